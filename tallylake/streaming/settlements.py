"""Match each opened transaction with its settlement, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.dates import more_than_hours_apart
from tallylake.operators.dedup import TRANSACTION_KEY, filter_events_with_id
from tallylake.schemas import BIGINT, STRING, TIMESTAMP, schema
from tallylake.sources.lake import Lake
from tallylake.sources.table import UpsertTable
from tallylake.streaming.runner import start_stateful_stream

OPENING_STATUSES = ("pending", "authorised", "received")
DUE_HOURS = 168

MATCHES = schema(
    transactionId=STRING,
    openedAt=TIMESTAMP,
    settledReceivedAt=TIMESTAMP,
    outcome=STRING,
    changeCents=BIGINT,
)


def settlement_matches_table(lake: Lake) -> UpsertTable:
    return lake.upsert_table("live/settlement_matches", MATCHES, TRANSACTION_KEY)


def match_settlements(events: DataFrame, due_hours: int = DUE_HOURS) -> DataFrame:
    """Classify each opened transaction as matched, overdue or unmatched from its first opening and first settlement.

    An aggregation keeps two events per ID in state, whereas a stream-stream join would keep and pair every duplicate.
    """
    is_opening = col("status").isin(*OPENING_STATUSES)
    is_settlement = col("status") == "settled"
    opening = col("opening")
    settlement = col("settlement")

    def get_first_event(condition: Column) -> Column:
        return min_by(
            struct("receivedAt", "amountCents"), when(condition, col("messageSeq"))
        )

    is_overdue = more_than_hours_apart(
        opening["receivedAt"], settlement["receivedAt"], due_hours
    )
    return (
        filter_events_with_id(events)
        .filter(is_opening | is_settlement)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            get_first_event(is_opening).alias("opening"),
            get_first_event(is_settlement).alias("settlement"),
        )
        .filter(opening.isNotNull())
        .select(
            *TRANSACTION_KEY,
            opening["receivedAt"].alias("openedAt"),
            settlement["receivedAt"].alias("settledReceivedAt"),
            when(settlement.isNull(), "unmatched")
            .when(is_overdue, "overdue")
            .otherwise("matched")
            .alias("outcome"),
            (settlement["amountCents"] - opening["amountCents"]).alias("changeCents"),
        )
    )


def start_settlement_matching(
    events: DataFrame, lake: Lake, drain: bool = False
) -> StreamingQuery:
    """Start a stream that upserts settlement matches. Unmatched transactions are held in checkpointed state."""
    table = settlement_matches_table(lake)
    return start_stateful_stream(
        match_settlements(events),
        lake.checkpoint("settlements"),
        table,
        table.upsert,
        drain,
    )
