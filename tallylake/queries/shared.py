"""Shared helpers for the built-in queries: hash keys, scratch lakes and input readers."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.functions.hashing import HashKey
from tallylake.operators.bronze import filter_partitioned_lines
from tallylake.operators.dedup import get_first_valid_events
from tallylake.operators.pseudonymize import hash_fields
from tallylake.sources.inputs import read_for_parsing, read_input
from tallylake.sources.lake import RAW_TABLE, Lake
from tallylake.sources.scratch import new_scratch_folder

# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.tallylake.secret"
NEXT_SECRET_SETTING = "spark.tallylake.nextSecret"

# These sample data keys are publicly known and insecure. Configure the two settings above for real data.
SAMPLE_SECRET = "test-key"
SAMPLE_NEXT_SECRET = "test-key-2"

# Each query loads its input once into an empty lake, so a content-derived batch name is not needed.
INPUT_BATCH_NAME = "input"


def get_hash_key(spark: SparkSession) -> HashKey:
    return HashKey(spark.conf.get(SECRET_SETTING, SAMPLE_SECRET))


def get_next_hash_key(spark: SparkSession) -> HashKey:
    return HashKey(spark.conf.get(NEXT_SECRET_SETTING, SAMPLE_NEXT_SECRET))


def scratch_lake(
    spark: SparkSession, with_catalog: bool = False, raw_table: str = RAW_TABLE
) -> Lake:
    """Create an empty lake in shared scratch space that lasts for the lifetime of the application."""
    database = f"lake_{uuid.uuid4().hex}" if with_catalog else None
    return Lake(spark, new_scratch_folder(spark, "lake"), database, raw_table)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "transaction_events")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first event with a valid date, without pseudonymisation."""
    return get_first_valid_events(read_events(spark, data_dir))


def read_partitioned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_partitioned_lines(read_for_parsing(spark, data_dir, "bronze_lines"))


def with_hashed_accounts(df: DataFrame) -> DataFrame:
    """Hash ``accountId``. Queries do this last because grouping is unaffected and there are fewer rows to hash."""
    return hash_fields(df, ["accountId"], get_hash_key(df.sparkSession))


def split_by_arrival(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split events into those received before ``cutoff`` and those received at or after it."""
    is_before_cutoff = col("receivedAt") < lit(cutoff)
    return events.filter(is_before_cutoff), events.filter(~is_before_cutoff)
