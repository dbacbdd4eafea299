"""Track each account's current balance by event time, so that a late event never overwrites a newer one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.hashing import HashKey
from tallylake.functions.text import is_non_empty
from tallylake.operators.dedup import filter_events_with_id, filter_timestamped_events
from tallylake.operators.pseudonymize import hash_fields
from tallylake.schemas import BIGINT, STRING, TIMESTAMP, schema
from tallylake.sources.lake import Lake
from tallylake.sources.table import UpsertTable
from tallylake.streaming.runner import start_stateful_stream

BALANCES = schema(
    accountId=STRING,
    balanceAt=TIMESTAMP,
    balanceCents=BIGINT,
    balanceCurrency=STRING,
    transactionId=STRING,
    lowestCents=BIGINT,
)


def balances_table(lake: Lake) -> UpsertTable:
    return lake.upsert_table("live/account_balances", BALANCES, ["accountId"])


def current_balances(events: DataFrame) -> DataFrame:
    """Return the latest balance and the lowest reported balance for each account."""
    balance = struct(
        timestamp_seconds("instant").alias("balanceAt"),
        col("balanceAfterCents").alias("balanceCents"),
        "balanceCurrency",
        "transactionId",
    )
    return (
        filter_timestamped_events(
            filter_events_with_id(events).filter(
                is_non_empty("accountId") & col("balanceAfterCents").isNotNull()
            )
        )
        .groupBy("accountId")
        .agg(
            max_by(balance, struct("instant", "messageSeq")).alias("latest"),
            F.min("balanceAfterCents").alias("lowestCents"),
        )
        .select("accountId", "latest.*", "lowestCents")
    )


def start_account_balances(
    events: DataFrame, lake: Lake, key: HashKey, drain: bool = False
) -> StreamingQuery:
    """Start a stream that upserts current balances, keyed by pseudonymised account ID."""
    table = balances_table(lake)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.upsert(hash_fields(batch_df, ["accountId"], key), batch_name)

    return start_stateful_stream(
        current_balances(events),
        lake.checkpoint("account_balances"),
        table,
        upsert_batch,
        drain,
    )
