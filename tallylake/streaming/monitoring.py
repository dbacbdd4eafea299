"""Operational monitoring of the bronze delivery failure rate and of idle hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, pmod, timestamp_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tallylake.operators.delivery import validate_records
from tallylake.operators.metrics import (
    IDLE_HOST_RULE,
    LowMetricRule,
    evaluate_low_metric_rule,
)
from tallylake.rules import FieldRules
from tallylake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from tallylake.sources.lake import Lake
from tallylake.sources.table import UpsertTable
from tallylake.streaming.runner import start_stateful_stream

DELIVERY_HEALTH = schema(
    hourStart=TIMESTAMP,
    records=BIGINT,
    failed=BIGINT,
    failureRate=DOUBLE,
    dataChars=BIGINT,
)

_HOUR_MILLIS = 3_600_000


def delivery_health_table(lake: Lake) -> UpsertTable:
    return lake.upsert_table("live/delivery_health", DELIVERY_HEALTH, ["hourStart"])


def delivery_health(records: DataFrame, rules: FieldRules) -> DataFrame:
    """Aggregate record count, payload size and bronze validation failures by UTC arrival hour."""
    arrival_millis = col("approximateArrivalTimestamp")
    return (
        validate_records(records, rules)
        .groupBy(
            timestamp_millis(
                arrival_millis - pmod(arrival_millis, lit(_HOUR_MILLIS))
            ).alias("hourStart")
        )
        .agg(
            count("*").alias("records"),
            count("reason").alias("failed"),
            (count("reason") / count("*")).alias("failureRate"),
            F.sum(length("data")).alias("dataChars"),
        )
    )


def start_delivery_health(
    records: DataFrame, lake: Lake, rules: FieldRules, drain: bool = False
) -> StreamingQuery:
    """Start a stream that upserts hourly delivery metrics, including the current partial hour."""
    table = delivery_health_table(lake)
    hourly_metrics = delivery_health(records, rules)
    return start_stateful_stream(
        hourly_metrics, lake.checkpoint("delivery_health"), table, table.upsert, drain
    )


def alarms_table(lake: Lake, rule: LowMetricRule = IDLE_HOST_RULE) -> UpsertTable:
    """Return the alarms table, which has one row per key and period end at which the rule fires.

    ``means`` holds the mean of each period, latest first.
    """
    alarm_schema = schema(
        **{rule.key: STRING}, periodEnd=TIMESTAMP, means=ArrayType(DOUBLE)
    )
    return lake.upsert_table(
        f"live/low_{rule.value}_alarms", alarm_schema, [rule.key, "periodEnd"]
    )


def start_low_metric_alarms(
    samples: DataFrame,
    lake: Lake,
    rule: LowMetricRule = IDLE_HOST_RULE,
    drain: bool = False,
) -> StreamingQuery:
    """Start a stream that updates the alarms table. Late samples are never dropped, so they can retract an alarm."""
    table = alarms_table(lake, rule)
    alarm_updates = evaluate_low_metric_rule(samples, rule).withColumn(
        "deleted", ~col("low")
    )
    return start_stateful_stream(
        alarm_updates,
        lake.checkpoint(f"low_{rule.value}_alarms"),
        table,
        table.upsert,
        drain,
    )
