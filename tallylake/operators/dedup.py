"""Deduplication by key: silver keeps the first event for each transaction, and the raw store keeps the last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tallylake.functions.dates import parse_epoch_seconds, parse_date_prefix
from tallylake.functions.text import ColumnOrName, to_column, is_non_empty
from tallylake.operators.parsing import evaluate_once
from tallylake.schemas import TRANSACTION_SCHEMA

TRANSACTION_KEY = ["transactionId"]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Nulls are not filled from later duplicates.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle. Each map task therefore emits at most
    one row per key, so a hot key costs no more than any other. Unlike ``min_by`` over a struct, it also lets
    Catalyst prune unused columns.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", row_number).filter(col("_rank") == 1).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return first_per_key(df, keys, [to_column(column).desc() for column in order_by])


def filter_events_with_id(events: DataFrame) -> DataFrame:
    """Keep events with a non-empty transaction id."""
    return events.filter(is_non_empty("transactionId"))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with an id and a valid event date, and add that date as ``day``."""
    return evaluate_once(
        filter_events_with_id(events), "day", parse_date_prefix("occurredAt")
    ).filter(col("day").isNotNull())


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep events whose ``occurredAt`` is a full timestamp, and add its epoch seconds as ``instant``."""
    return evaluate_once(events, "instant", parse_epoch_seconds("occurredAt")).filter(
        col("instant").isNotNull()
    )


def get_first_valid_events(events: DataFrame) -> DataFrame:
    """Return each transaction's first valid event and its ``day``, as in silver but without pseudonymization."""
    return first_per_key(filter_valid_events(events), TRANSACTION_KEY, ["messageSeq"])


def last_copies(events: DataFrame) -> DataFrame:
    """Return each transaction's last event, as in the raw store, whether or not it has a valid date."""
    return last_per_key(filter_events_with_id(events), TRANSACTION_KEY, ["messageSeq"])


def dedup_transactions(events: DataFrame) -> DataFrame:
    """Return each transaction's first event, with its event count in the batch as ``copies``. Dates are not checked."""
    value_cols = [
        name
        for name in [*TRANSACTION_SCHEMA.names, "messageSeq", "receivedAt"]
        if name not in TRANSACTION_KEY
    ]
    return (
        filter_events_with_id(events)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            min_by(struct(*value_cols), "messageSeq").alias("first"),
            count("*").alias("copies"),
        )
        .select(*TRANSACTION_KEY, "first.*", "copies")
    )
