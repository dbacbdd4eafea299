"""Size checks for choosing between the default plan, a broadcast and a plan that splits hot keys.

They only affect the execution plan, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructField,
)

SMALL_INPUT_BYTES = "spark.tallylake.smallInputBytes"
BROADCAST_BYTES = "spark.tallylake.broadcastBytes"
ROWS_PER_CHUNK = "spark.tallylake.pieceRows"
BATCH_BYTES_PER_CORE = "spark.tallylake.batchBytesPerCore"

_MIB = 1 << 20
_DEFAULTS = {
    SMALL_INPUT_BYTES: 2 * _MIB,
    BROADCAST_BYTES: 32 * _MIB,
    ROWS_PER_CHUNK: 20_000,
    BATCH_BYTES_PER_CORE: 256 * _MIB,
}

_BYTES_PER_FIELD = 16
_SMALL_WRITE_FACTOR = 4


def get_rows_per_chunk(spark: SparkSession) -> int:
    """Return the approximate number of rows per key that one task handles before the key is split."""
    return _get_int_setting(spark, ROWS_PER_CHUNK)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return _get_int_setting(spark, BROADCAST_BYTES)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, so that a backlog is processed and committed incrementally."""
    return (
        _get_int_setting(spark, BATCH_BYTES_PER_CORE)
        * spark.sparkContext.defaultParallelism
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate without running a job. It uses file sizes and ignores filter selectivity."""
    return int(
        str(
            rows.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
    )


def is_small(rows: DataFrame) -> bool:
    """Check whether the input is small enough to skip skew handling."""
    return estimate_size_bytes(rows) < _get_int_setting(
        rows.sparkSession, SMALL_INPUT_BYTES
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the uncompressed size of ``rows`` is within the broadcast limit. Runs one job to measure it."""
    size_bytes = rows.agg(F.sum(sum(map(_estimate_field_bytes, rows.schema)))).first()[
        0
    ]
    return (size_bytes or 0) <= broadcast_bytes(rows.sparkSession)


def gather_partitions(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``partition_cols`` so that each output partition gets a few large files instead of one per task.

    Rebalancing splits a skewed partition across tasks. Small batches avoid it because it would coalesce all partitions
    into one task, even though their write cost depends on the number of files rather than bytes.
    """
    if estimate_size_bytes(rows) < _SMALL_WRITE_FACTOR * _get_int_setting(
        rows.sparkSession, SMALL_INPUT_BYTES
    ):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, NumericType | BooleanType | DatetimeType):
        return lit(_BYTES_PER_FIELD)
    serialized = (
        value if isinstance(field.dataType, StringType | BinaryType) else to_json(value)
    )
    return coalesce(octet_length(serialized), lit(0)).cast("bigint") + _BYTES_PER_FIELD


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
