"""Sessionise each account's debits into spending bursts, using a 30-minute inactivity gap.

Spark's session windows require a watermark, which would drop late debits. Bursts are stored in a table instead, and
each micro-batch is merged into the bursts of the affected accounts. Individual debits are also logged, because erasing
one can shorten or split a burst, and that cannot be derived from the burst's aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    max_by,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.text import is_non_empty
from tallylake.operators.dedup import filter_timestamped_events, filter_valid_events
from tallylake.schemas import BIGINT, STRING, schema
from tallylake.session import cached
from tallylake.sources.lake import Lake
from tallylake.sources.table import Table, UpsertTable
from tallylake.streaming.first_write import filter_first_seen, with_copy_counts
from tallylake.streaming.runner import start_stateful_stream

GAP_SECONDS = 1800
MIN_DEBITS = 3

_BURSTS = schema(
    accountId=STRING,
    firstSecond=BIGINT,
    lastSecond=BIGINT,
    txCount=BIGINT,
    debitCents=BIGINT,
)
_DEBITS = schema(
    transactionId=STRING,
    accountId=STRING,
    instant=BIGINT,
    amountCents=BIGINT,
    batch=STRING,
    writeNo=BIGINT,
)


def spending_bursts(lake: Lake, min_debits: int = MIN_DEBITS) -> DataFrame:
    """Return stored bursts with at least ``min_debits`` debits, including those that are still open."""
    return (
        _bursts_table(lake)
        .read()
        .filter(col("txCount") >= min_debits)
        .select(
            "accountId",
            timestamp_seconds("firstSecond").alias("burstStart"),
            timestamp_seconds("lastSecond").alias("burstEnd"),
            "txCount",
            "debitCents",
        )
    )


def start_spending_bursts(
    events: DataFrame, lake: Lake, drain: bool = False
) -> StreamingQuery:
    """Start a stream that updates bursts from each debit's first occurrence.

    A late debit can extend a burst or merge two bursts.
    """
    table = _bursts_table(lake)
    debit_log = burst_debits_table(lake)

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_metadata = {
            "batch": lit(batch_name),
            "writeNo": lit(debit_log.versions.current().number + 1).cast("bigint"),
        }
        with cached(_filter_debits(filter_first_seen(batch_df))) as debits, cached(
            _partial_bursts(debits)
        ) as partial_bursts:
            debit_log.append(debits.withColumns(batch_metadata), batch_name)
            table.upsert(
                _compute_burst_changes(
                    table.read_matching(partial_bursts, ["accountId"]), partial_bursts
                ),
                batch_name,
            )

    projected_df = filter_valid_events(events).select(
        "transactionId", "messageSeq", "accountId", "occurredAt", "amountCents"
    )
    return start_stateful_stream(
        with_copy_counts(projected_df),
        lake.checkpoint("spending_bursts"),
        table,
        merge_batch,
        drain,
    )


def burst_debits_table(lake: Lake) -> Table:
    """Return the log of debits from which bursts are computed."""
    return lake.table("restricted/burst_debits", _DEBITS)


def rebuild_bursts(lake: Lake) -> None:
    """Rebuild the stored bursts after deletions from the debit log."""
    table = _bursts_table(lake)
    debits = burst_debits_table(lake).read()
    if table.log.location() is None:
        return
    # Exclude a batch that was logged but not yet merged, because the stream will merge it on restart.
    latest_batch = debits.agg(max_by("batch", "writeNo")).first()[0]
    merged_debits = (
        debits
        if table.has_batch(latest_batch)
        else debits.filter(col("batch") != latest_batch)
    )
    bursts = _compute_burst_changes(
        table.read().limit(0), _partial_bursts(merged_debits)
    )
    table.log.rewrite(
        lambda _: bursts.withColumn("writeNo", lit(0).cast("bigint")), writes=1
    )


def _bursts_table(lake: Lake) -> UpsertTable:
    return lake.upsert_table(
        "restricted/spending_bursts", _BURSTS, ["accountId", "firstSecond"]
    )


def _filter_debits(transactions: DataFrame) -> DataFrame:
    return filter_timestamped_events(
        transactions.filter(is_non_empty("accountId") & (col("amountCents") < 0))
    )


def _partial_bursts(debits: DataFrame) -> DataFrame:
    """Pre-aggregate debits per account into tumbling windows of ``GAP_SECONDS``.

    Debits in the same window always belong to the same burst, so one row per account and window is enough.
    """
    return (
        debits.groupBy("accountId", floor(col("instant") / GAP_SECONDS))
        .agg(
            F.min("instant").alias("firstSecond"),
            F.max("instant").alias("lastSecond"),
            count("*").alias("txCount"),
            (-F.sum("amountCents")).alias("debitCents"),
        )
        .select(*_BURSTS.names)
    )


def _compute_burst_changes(
    stored_bursts: DataFrame, partial_bursts: DataFrame
) -> DataFrame:
    """Return upserts for bursts with new debits, and a tombstone for each stored burst merged into one of them.

    The window partition holds at most two rows per half hour of an account's history, regardless of its debit count.
    """
    account_window = Window.partitionBy("accountId").orderBy("firstSecond", "storedAs")
    max_previous_end = F.max("lastSecond").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = coalesce(
        col("firstSecond") - max_previous_end >= GAP_SECONDS, lit(True)
    )
    return (
        stored_bursts.withColumn("storedAs", col("firstSecond"))
        .unionByName(partial_bursts, allowMissingColumns=True)
        .withColumn("burst", when(is_burst_start, col("firstSecond")))
        .withColumn("burst", F.max("burst").over(account_window))
        .groupBy("accountId", "burst")
        .agg(
            F.max("lastSecond").alias("lastSecond"),
            F.sum("txCount").alias("txCount"),
            F.sum("debitCents").alias("debitCents"),
            collect_list("storedAs").alias("absorbed"),
            bool_or(col("storedAs").isNull()).alias("changed"),
        )
        .filter(col("changed"))
        .withColumn("firstSecond", explode(array_union(array("burst"), "absorbed")))
        .withColumn("deleted", col("firstSecond") != col("burst"))
    )
