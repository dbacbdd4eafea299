"""Daily volume by each transaction's latest state. Gold cannot provide this because silver keeps the first state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.dedup import TRANSACTION_KEY, last_per_key, filter_valid_events
from tallylake.schemas import BIGINT, DATE, STRING, schema
from tallylake.session import cached
from tallylake.sources.lake import Lake
from tallylake.sources.table import Table, UpsertTable
from tallylake.streaming.runner import start_stream

_GROUP = schema(day=DATE, transactionType=STRING, status=STRING)
_STATES = schema(_GROUP, transactionId=STRING, messageSeq=BIGINT, amountCents=BIGINT)
# Count non-null amounts so that a total reverts to null when the last one is retracted.
_SUMS = schema(txCount=BIGINT, knownAmounts=BIGINT, totalCents=BIGINT)


def latest_state_volume(lake: Lake) -> DataFrame:
    """Return the stored totals by day, transaction type and status."""
    total = when(col("knownAmounts") > 0, col("totalCents"))
    return (
        _totals_table(lake)
        .read()
        .select(*_GROUP.names, "txCount", total.alias("totalCents"))
    )


def latest_states_table(lake: Lake) -> UpsertTable:
    return lake.upsert_table("live/latest_states", _STATES, TRANSACTION_KEY)


def rebuild_latest_state_totals(lake: Lake) -> None:
    """Recompute the totals table, if it exists, after states have been deleted."""
    totals = _totals_table(lake)
    states = latest_states_table(lake).read()
    if totals.location():
        totals.rewrite(
            lambda totals_df: _apply_changes_to_totals(
                totals_df.limit(0), states.withColumn("old", lit(None).cast(_STATES))
            )
        )


def start_latest_state_volume(
    events: DataFrame, lake: Lake, drain: bool = False
) -> StreamingQuery:
    """Update totals incrementally: a newer event retracts its transaction's previous contribution and adds its own.

    A streaming aggregation does not expose the value it replaced, so the states are stored in a table.
    """
    states = latest_states_table(lake)
    totals = _totals_table(lake)

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        if states.has_batch(batch_name):
            return
        with cached(
            last_per_key(batch_df, TRANSACTION_KEY, ["messageSeq"])
        ) as incoming_df:
            stored_df = states.read_matching(incoming_df, TRANSACTION_KEY).select(
                *TRANSACTION_KEY, struct("*").alias("old")
            )
            is_newer = col("old").isNull() | (col("messageSeq") > col("old.messageSeq"))
            with cached(
                incoming_df.join(stored_df, TRANSACTION_KEY, "left").filter(is_newer)
            ) as changes:
                # Write totals first because they need the old states. On replay, this write is skipped by batch name.
                totals.rewrite(
                    lambda totals_df: _apply_changes_to_totals(totals_df, changes),
                    batch_name,
                )
                states.upsert(changes, batch_name)

    return start_stream(
        filter_valid_events(events).select(*_STATES.names),
        lake.checkpoint("latest_state"),
        merge_batch,
        drain,
    )


def _totals_table(lake: Lake) -> Table:
    return lake.table("live/latest_state_volume", schema(_GROUP, _SUMS))


def _apply_changes_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    def compute_deltas(states: DataFrame, sign: int) -> DataFrame:
        return states.select(
            *_GROUP.names,
            lit(sign).alias("txCount"),
            (sign * col("amountCents").isNotNull().cast("int")).alias("knownAmounts"),
            (sign * col("amountCents")).alias("totalCents"),
        )

    retractions = changes.filter(col("old").isNotNull()).select("old.*")
    return (
        totals.unionByName(compute_deltas(changes, 1))
        .unionByName(compute_deltas(retractions, -1))
        .groupBy(*_GROUP.names)
        .agg(*(F.sum(name).alias(name) for name in _SUMS.names))
        .filter(col("txCount") > 0)
    )
