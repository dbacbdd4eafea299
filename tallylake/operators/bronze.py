"""Schema on read: parse schemaless bronze lines into typed rows and validate them for silver."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_variant_get, when

from tallylake.functions.dates import parse_date_prefix, more_than_hours_apart
from tallylake.functions.folders import (
    partition_day,
    is_day_partition_path,
    key_in_day_partitions,
    partition_values_from_key,
)
from tallylake.functions.json_values import STRICT_READERS, is_present
from tallylake.functions.text import is_non_empty
from tallylake.operators.parsing import (
    VARIANT,
    parse_json,
    typed_fields,
    build_parse_schema,
)
from tallylake.schemas import (
    BRONZE_RECORD_SCHEMA,
    DAY_PARTITION_COLUMNS,
    SILVER_SCHEMA,
    STRING,
    schema,
)

# Sort columns that give the order in which lines were written.
LINE_ORDER = ("writtenAt", "objectKey", "lineNo")

_WORKING_COLUMNS = (
    *LINE_ORDER,
    "line",
    "lineState",
    "reason",
    "noticeSeq",
    "queueSeq",
    "misfiled",
)


@dataclass(frozen=True)
class ExtraField:
    """A column read from an undeclared bronze field, such as ``ExtraField("deviceKind", "device.kind", "string")``."""

    name: str
    path: str
    type: str

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.name, re.ASCII) or not re.fullmatch(
            r"\w+(\.\w+)*", self.path, re.ASCII
        ):
            raise ValueError(
                f"{self} needs a plain name and a dotted path of plain names"
            )
        if self.type not in STRICT_READERS:
            raise ValueError(
                f"{self} must have one of the types {', '.join(STRICT_READERS)}"
            )
        if {self.name.lower(), self.root.lower()} & {
            name.lower() for name in SILVER_SCHEMA.names
        }:
            raise ValueError(f"{self} collides with a declared column")
        if self.name.lower() in map(str.lower, _WORKING_COLUMNS):
            raise ValueError(
                f"{self} needs another name, since the jobs use that one themselves"
            )

    @classmethod
    def parse(cls, text: str) -> "ExtraField":
        """Parse a ``name:path:type`` string."""
        if text.count(":") != 2:
            raise ValueError(f"{text!r} is not written as name:path:type")
        return cls(*text.split(":"))

    @property
    def root(self) -> str:
        return self.path.partition(".")[0]

    def read(self, parsed: Column) -> Column:
        value = try_variant_get(
            parsed[self.root], "$" + self.path.removeprefix(self.root), "variant"
        )
        return STRICT_READERS[self.type](value)


def filter_partitioned_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose ``objectKey`` is in a day partition, and add its ``year``, ``month`` and ``day``."""
    return lines.filter(is_day_partition_path("objectKey")).withColumns(
        partition_values_from_key("objectKey")
    )


def parse_lines(lines: DataFrame, extra_fields: Sequence[ExtraField] = ()) -> DataFrame:
    """Skip blank lines and add the declared fields, ``extra_fields`` and ``lineState``.

    The state is ``unreadable`` if the line is not a JSON object, ``mistyped`` if an amount or the flag has the wrong
    JSON type (only that field is set to null), and ``ok`` otherwise.
    """
    parsed = col("_parsed")
    parse_schema = schema(
        build_parse_schema(BRONZE_RECORD_SCHEMA),
        **{field.root: VARIANT for field in extra_fields},
    )
    non_string_cols = [
        field.name for field in BRONZE_RECORD_SCHEMA if field.dataType != STRING
    ]
    has_type_mismatch = reduce(
        or_, (col(name).isNull() & is_present(parsed[name]) for name in non_string_cols)
    )
    return (
        parse_json(
            lines.filter(col("line").rlike(r"\S")), "line", parse_schema, "_parsed"
        )
        .withColumns(
            typed_fields(parsed, BRONZE_RECORD_SCHEMA)
            | {field.name: field.read(parsed) for field in extra_fields}
        )
        .withColumn(
            "lineState",
            when(parsed.isNull(), "unreadable")
            .when(has_type_mismatch, "mistyped")
            .otherwise("ok"),
        )
        .drop("_parsed")
    )


def validate_lines(
    lines: DataFrame, extra_fields: Sequence[ExtraField] = ()
) -> DataFrame:
    """Apply ``parse_lines`` and add a rejection ``reason``, which is null for lines that are valid for silver."""
    reason = (
        when(col("lineState") != "ok", col("lineState"))
        .when(~is_non_empty("transactionId"), "missing_id")
        .when(col("occurredAt").isNull(), "missing_date")
        .when(parse_date_prefix("occurredAt").isNull(), "bad_date")
    )
    return parse_lines(lines, extra_fields).withColumn("reason", reason)


def get_valid_lines(
    lines: DataFrame, extra_fields: Sequence[ExtraField] = ()
) -> DataFrame:
    """Return the parsed lines that pass validation for silver."""
    return (
        validate_lines(lines, extra_fields)
        .filter(col("reason").isNull())
        .drop("line", "lineState", "reason")
    )


def get_valid_lines_for_days(lines: DataFrame, days: Iterable[str]) -> DataFrame:
    """Return all valid lines in the given day partitions, in the silver schema, as input for replaying those days."""
    return get_valid_lines(
        lines.filter(key_in_day_partitions("objectKey", days))
    ).select(*SILVER_SCHEMA.names)


def list_partition_days(df: DataFrame) -> list[str]:
    """List the day partitions in ``df`` as ``YYYY-MM-DD``. The collected list scales with days, not data volume."""
    return sorted(row[0] for row in df.select(partition_day()).distinct().collect())


def list_recently_written_days(lines: DataFrame, lookback_hours: int) -> list[str]:
    """List the day partitions written to within ``lookback_hours`` of the latest write to any partition."""
    partitions = lines.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.max("writtenAt").alias("lastWrittenAt")
    )
    latest_write = partitions.agg(F.max("lastWrittenAt")).scalar()
    return list_partition_days(
        partitions.filter(
            ~more_than_hours_apart("lastWrittenAt", latest_write, lookback_hours)
        )
    )
