"""Date and timestamp expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from tallylake.functions.text import ColumnOrName, to_column

SECONDS_PER_DAY = 24 * 60 * 60

_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"\A.{{10}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` as a date, or return null if it is invalid.

    This is the sender's local date: ``2024-03-15T23:30:00-05:00`` is 15 March.
    """
    prefix = substring(to_column(text).cast("binary"), 1, 10)

    def byte_at(position: int) -> Column:
        return substring(prefix, position, 1)

    # The cast validates the digits, but also accepts signs, padding, short forms and the year 0. Comparing bytes
    # rules those out at a fraction of the cost of a regular expression, and nearly every job runs this on every row.
    is_full_date = (
        (prefix >= b"0001")
        & (byte_at(5) == b"-")
        & (byte_at(8) == b"-")
        & byte_at(10).between(b"0", b"9")
    )
    return when(is_full_date, prefix.cast("string").try_cast("date"))


def is_iso_timestamp(text: ColumnOrName) -> Column:
    """Check whether the text is an ISO 8601 timestamp that ``parse_epoch_seconds`` can parse."""
    return (
        to_column(text).rlike(_ISO_TIMESTAMP_PATTERN)
        & parse_date_prefix(text).isNotNull()
    )


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp to Unix epoch seconds, or return null if it is invalid.

    Expects ``yyyy-MM-ddTHH:mm:ss``, optional fractional seconds (ignored), then ``Z`` or a UTC offset.
    """
    text = to_column(text)

    def parse_digits(position: int) -> Column:
        return substring(text, position, 2).try_cast("bigint")

    local_seconds = unix_date(parse_date_prefix(text)).cast("bigint") * SECONDS_PER_DAY
    local_seconds += parse_digits(12) * 3600 + parse_digits(15) * 60 + parse_digits(18)
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = when(text.endswith("Z"), 0).otherwise(
        sign * (parse_digits(-5) * 3600 + parse_digits(-2) * 60)
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), local_seconds - offset)


def local_hour(text: ColumnOrName) -> Column:
    """Extract the sender's local hour from an ISO 8601 timestamp, or return null if it is invalid."""
    return when(is_iso_timestamp(text), substring(text, 12, 2).try_cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName, milliseconds: bool = True) -> Column:
    """Format a timestamp as ISO 8601 in UTC, for example ``2024-03-15T10:30:00.000Z``."""
    millis_of_day = pmod(unix_millis(timestamp), lit(SECONDS_PER_DAY * 1000))

    def format_part(unit_millis: int, modulus: int, width: int = 2) -> Column:
        return lpad(
            (floor(millis_of_day / unit_millis) % modulus).cast("string"), width, "0"
        )

    time_of_day = concat_ws(
        ":", format_part(3_600_000, 24), format_part(60_000, 60), format_part(1000, 60)
    )
    if milliseconds:
        time_of_day = concat_ws(".", time_of_day, format_part(1, 1000, width=3))
    return concat(utc_date(timestamp).cast("string"), lit("T"), time_of_day, lit("Z"))


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(to_column(day).cast("string"), 1, 7)


def more_than_hours_apart(start: ColumnOrName, end: ColumnOrName, hours: int) -> Column:
    """Check whether ``end`` is more than ``hours`` after ``start``, to the microsecond and regardless of DST."""
    return unix_micros(end) - unix_micros(start) > hours * 3600 * 1_000_000
