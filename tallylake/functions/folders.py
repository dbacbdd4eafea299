"""Helpers for bronze's Hive-style date partitions: ``events/year=YYYY/month=MM/day=DD/``."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    substring,
    substring_index,
)

from tallylake.functions.text import ColumnOrName, to_column
from tallylake.schemas import DAY_PARTITION_COLUMNS

EVENTS_FOLDER = "events"

# Patterns for the partition values in an object key. The digits need not form a valid date.
_PARTITION_PATTERNS = {
    "year": "year=([0-9]{4})",
    "month": "month=([0-9]{2})",
    "day": "day=([0-9]{2})",
}


def partition_values_from_time(text: ColumnOrName) -> dict[str, Column]:
    """Extract year, month and day substrings from an event timestamp, without parsing or time zone conversion."""
    return {
        "year": substring(text, 1, 4),
        "month": substring(text, 6, 2),
        "day": substring(text, 9, 2),
    }


def partition_values_from_key(key: ColumnOrName) -> dict[str, Column]:
    """Extract the first year, month and day partition values found anywhere in an object key."""
    return {
        name: regexp_extract(key, pattern, 1)
        for name, pattern in _PARTITION_PATTERNS.items()
    }


def has_date_partition(key: ColumnOrName) -> Column:
    """Check whether an object key contains year, month and day partition values anywhere. Never returns null."""
    has_year, has_month, has_day = (
        to_column(key).rlike(pattern) for pattern in _PARTITION_PATTERNS.values()
    )
    return to_column(key).isNotNull() & has_year & has_month & has_day


def in_events_folder(key: ColumnOrName) -> Column:
    return to_column(key).startswith(f"{EVENTS_FOLDER}/")


def is_day_partition_path(key: ColumnOrName) -> Column:
    """Check whether an object key starts with a bronze day partition path."""
    return in_events_folder(key) & to_column(key).rlike(
        rf"\A{EVENTS_FOLDER}/{'/'.join(_PARTITION_PATTERNS.values())}/"
    )


def extract_key_prefix(key: ColumnOrName) -> Column:
    """Return an object key's prefix, up to and including the last slash."""
    return left(key, length(key) - length(substring_index(key, "/", -1)))


def partition_path() -> Column:
    """Build the partition path from a row's year, month and day columns."""
    segments = (
        concat(lit(f"{name}="), name, lit("/")) for name in DAY_PARTITION_COLUMNS
    )
    return concat(lit(f"{EVENTS_FOLDER}/"), *segments)


def partition_day() -> Column:
    """Format a row's year, month and day columns as ``YYYY-MM-DD``, which is how jobs identify a day partition."""
    return concat_ws("-", *DAY_PARTITION_COLUMNS)


def partition_values_from_day(day: str) -> dict[str, str]:
    """Split a ``YYYY-MM-DD`` string into year, month and day partition values."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"the day {day!r} is not written as YYYY-MM-DD")
    return dict(zip(DAY_PARTITION_COLUMNS, day.split("-")))


def day_folder(day: str) -> str:
    """Return the partition path for a ``YYYY-MM-DD`` string."""
    return "/".join(
        [
            EVENTS_FOLDER,
            *(
                f"{name}={value}"
                for name, value in partition_values_from_day(day).items()
            ),
        ]
    )


def in_day_partitions(days: Iterable[str]) -> Column:
    """Check whether a row is in one of the given day partitions. Enables partition pruning on stored layers."""
    return partition_day().isin(list(days))


def key_in_day_partitions(key: ColumnOrName, days: Iterable[str]) -> Column:
    """Check whether an object key is in one of the given day partitions.

    Unlike a regex, these prefix predicates are pushed down to the Parquet scan.
    """
    predicates = [to_column(key).startswith(f"{day_folder(day)}/") for day in days] or [
        lit(False)
    ]
    while len(predicates) > 1:
        # Combine predicates pairwise to keep the expression tree shallow for thousands of days.
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return predicates[0]
