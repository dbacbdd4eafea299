"""String column expressions: empty checks, base64, URL decoding and identifiers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    when,
)

ColumnOrName = Column | str

# The alphabet is spelled out because Java matches listed characters several times faster than ranges.
_BASE64_PATTERN = rf"\A[{string.ascii_letters}{string.digits}+/]*={{0,2}}\z"


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor ``""``. Whitespace counts as non-empty. The result is never null."""
    text = to_column(text)
    return text.isNotNull() & (text != "")


def is_base64(text: ColumnOrName) -> Column:
    """Check for standard, padded base64. Spark's decoder skips invalid characters, so it cannot validate input."""
    text = to_column(text)
    return (octet_length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN)


def to_base64(text: ColumnOrName) -> Column:
    """Base64-encode the UTF-8 bytes, removing the line breaks that Spark inserts."""
    return replace(base64(to_column(text).cast("binary")), lit("\r\n"))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(to_column(data).cast("string"))


def decode_url(text: ColumnOrName) -> Column:
    """URL-decode text, treating ``+`` as a space. Return null if an escape is malformed or is not valid UTF-8."""
    text = to_column(text)
    has_malformed_escape = text.rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder replaces invalid bytes with U+FFFD, so mask existing U+FFFD characters before checking for one.
    has_invalid_utf8 = try_url_decode(
        regexp_replace(text, "(?i)%EF%BF%BD|\ufffd", "_")
    ).contains("\ufffd")
    return when(~has_malformed_escape & ~has_invalid_utf8, try_url_decode(text))


def normalize_iban(iban: ColumnOrName) -> Column:
    """Remove spaces from an IBAN and uppercase its ASCII letters."""
    return translate(iban, "abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def deterministic_uuid(*parts: ColumnOrName) -> Column:
    """Hash ``parts`` into a UUID-formatted id, so that a retried task generates the same ids."""
    digest = md5(concat_ws("/", *parts))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
