"""Transaction lifecycle analytics, from opening to settlement. These read all events, as silver keeps only the first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, struct, when

from tallylake.functions.dates import parse_epoch_seconds, parse_date_prefix, utc_date
from tallylake.operators.dedup import (
    TRANSACTION_KEY,
    first_per_key,
    filter_events_with_id,
    last_per_key,
)
from tallylake.operators.parsing import evaluate_once
from tallylake.operators.quantiles import (
    discrete_percentile,
    build_histogram,
    with_cumulative_counts,
)
from tallylake.operators.skew import (
    lead_row,
    lag_row,
    running_sum,
    with_skew_safe_windows,
)
from tallylake.schemas import STATUSES

SETTLED = "settled"


def status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's status and amount, with a validity interval per version."""
    tracked_cols = ["status", "amountCents"]
    order_cols = ["messageSeq"]
    events = filter_events_with_id(events).select(
        *TRANSACTION_KEY, *order_cols, "receivedAt", *tracked_cols
    )
    changes = (
        with_skew_safe_windows(
            events.distinct(),
            TRANSACTION_KEY,
            order_cols,
            like=events,
            before=lag_row(*tracked_cols),
        )
        .filter(~col("before").eqNullSafe(struct(*tracked_cols)))
        .drop("before")
    )
    window_functions = {"number": running_sum(lit(1)), "next": lead_row("receivedAt")}
    return with_skew_safe_windows(
        changes, TRANSACTION_KEY, order_cols, like=events, **window_functions
    ).select(
        *TRANSACTION_KEY,
        col("number").cast("int").alias("versionNo"),
        *tracked_cols,
        col("receivedAt").alias("validFrom"),
        col("next.receivedAt").alias("validTo"),
        col("next").isNull().alias("isCurrent"),
    )


def settlement_lag(events: DataFrame) -> DataFrame:
    """Summarise seconds from occurrence to settlement by bank and type, using each transaction's first settled event."""
    group_keys = ["accountBic", "transactionType"]
    lag = col("lag")
    settled = filter_events_with_id(events).filter(col("status") == SETTLED)
    settled = evaluate_once(
        settled,
        "lag",
        parse_epoch_seconds("settledAt") - parse_epoch_seconds("occurredAt"),
    )
    lags = first_per_key(
        settled.filter(lag.isNotNull()), TRANSACTION_KEY, ["messageSeq"]
    ).filter(lag >= 0)
    return (
        with_cumulative_counts(
            build_histogram(lags, group_keys, "lag"), group_keys, "lag"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("txCount"),
            (F.sum(lag.cast("double") * col("weight")) / F.sum("weight")).alias(
                "meanSeconds"
            ),
            discrete_percentile("lag", 50).alias("p50Seconds"),
            discrete_percentile("lag", 95).alias("p95Seconds"),
            F.max(lag).alias("maxSeconds"),
        )
    )


def unsettled_aging(events: DataFrame) -> DataFrame:
    """Aggregate transactions that never settled by latest status, currency and age as of the latest event date."""
    as_of_date = events.agg(utc_date(F.max("receivedAt"))).scalar()
    age = col("age")
    age_band = (
        when(age <= 7, "week")
        .when(age <= 30, "month")
        .when(age > 30, "older")
        .otherwise("unknown")
    )
    # Settled events sort last within an id, so the selected row is unsettled only if the transaction never settled.
    latest = last_per_key(
        filter_events_with_id(events),
        TRANSACTION_KEY,
        [col("status").eqNullSafe(SETTLED), "messageSeq"],
    )
    return (
        latest.filter(
            col("status").isin([status for status in STATUSES if status != SETTLED])
        )
        .withColumn("age", datediff(as_of_date, parse_date_prefix("occurredAt")))
        .withColumn("ageBand", age_band)
        .groupBy("status", "currency", "ageBand")
        .agg(
            count("*").alias("txCount"),
            coalesce(F.sum(F.abs("amountCents")), lit(0)).alias("openCents"),
        )
    )
