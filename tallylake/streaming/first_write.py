"""Streaming deduplication that keeps the first occurrence of each transaction. IDs never expire from state.

``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, and would shuffle all rows of a hot key to
one task. The state here is a count per ID instead, which allows map-side aggregation: an ID is new if and only if all
occurrences counted so far are in the current batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.hashing import HashKey
from tallylake.operators.dedup import TRANSACTION_KEY, filter_valid_events
from tallylake.operators.pseudonymize import hash_fields
from tallylake.schemas import BIGINT, DATE, STRING, schema
from tallylake.sources.lake import Lake
from tallylake.sources.table import Table
from tallylake.streaming.runner import start_stateful_stream

FIRST_WRITES = schema(
    transactionId=STRING,
    messageSeq=BIGINT,
    accountId=STRING,
    day=DATE,
    amountCents=BIGINT,
    status=STRING,
)


def first_writes_table(lake: Lake) -> Table:
    return lake.table("live/first_writes", FIRST_WRITES)


def with_copy_counts(events: DataFrame) -> DataFrame:
    """Union each micro-batch's events with one row per ID holding its running count, ``copiesSoFar``."""
    counts = events.groupBy(*TRANSACTION_KEY).agg(count("*").alias("copiesSoFar"))
    return events.unionByName(counts, allowMissingColumns=True)


def filter_first_seen(batch_df: DataFrame) -> DataFrame:
    """Return the first event of each previously unseen ID in a ``with_copy_counts`` micro-batch."""
    event = struct(
        *(
            name
            for name in batch_df.columns
            if name not in [*TRANSACTION_KEY, "copiesSoFar"]
        )
    )
    is_new = count("messageSeq") == F.max("copiesSoFar")
    return (
        batch_df.groupBy(*TRANSACTION_KEY)
        .agg(min_by(event, "messageSeq").alias("first"), is_new.alias("isNew"))
        .filter(col("isNew"))
        .select(*TRANSACTION_KEY, "first.*")
    )


def start_first_writes(
    events: DataFrame, lake: Lake, key: HashKey, drain: bool = False
) -> StreamingQuery:
    """Start a stream that writes each transaction's first valid event to an append-only table."""
    table = first_writes_table(lake)

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(
            hash_fields(filter_first_seen(batch_df), ["accountId"], key), batch_name
        )

    events_with_counts = with_copy_counts(
        filter_valid_events(events).select(*FIRST_WRITES.names)
    )
    return start_stateful_stream(
        events_with_counts, lake.checkpoint("first_writes"), table, append_batch, drain
    )
