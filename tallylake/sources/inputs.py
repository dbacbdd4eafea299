"""Input table readers with explicit schemas. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallylake.operators.sizing import (
    get_max_batch_bytes,
    estimate_size_bytes,
    is_small,
)
from tallylake.schemas import INPUT_SCHEMAS

_ROW_GROUP_BYTES = 128 << 20


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in size-limited micro-batches: existing files oldest first, then new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    # The braces make the path a glob, which unlike a plain path can match a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_input``, for JSON or base64 text that is far more expensive to parse than to shuffle.

    Parquet row groups are not splittable, so a table with too few to use the available cores is repartitioned first.
    Larger tables are not shuffled.
    """
    df = read_input(spark, data_dir, table)
    return repartition_if_needed(df, stored=df)


def stream_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Streaming equivalent of ``read_for_parsing``, for processing a table's backlog."""
    return repartition_if_needed(
        stream_input(spark, data_dir, table), stored=read_input(spark, data_dir, table)
    )


def repartition_if_needed(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if the file splits of its source table, ``stored``, would leave most idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if _has_enough_partitions(stored, num_cores) else df.repartition(num_cores)
    )


def _has_enough_partitions(stored: DataFrame, num_cores: int) -> bool:
    if estimate_size_bytes(stored) >= num_cores * _ROW_GROUP_BYTES:
        return True
    # Counting the non-empty splits reads only the Parquet footers.
    return (
        not is_small(stored)
        and 2 * stored.select(spark_partition_id()).distinct().count() > num_cores
    )
