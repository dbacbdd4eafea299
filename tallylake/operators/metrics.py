"""Detect periods in which a metric stays below a threshold, such as the CPU usage of an idle dashboard host."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    forall,
    lit,
    timestamp_seconds,
    try_divide,
    try_sum,
    unix_seconds,
    when,
)

from tallylake.operators.skew import running_sum, with_skew_safe_windows


@dataclass(frozen=True)
class LowMetricRule:
    """Fires when a key's mean value is strictly below ``threshold`` for ``periods`` consecutive clock-aligned periods.

    A period without samples does not count as low. The defaults define the idle host alarm.
    """

    key: str = "instanceId"
    time: str = "sampledAt"
    value: str = "cpuPercent"
    period_seconds: int = 300
    periods: int = 2
    threshold: float = 5.0


IDLE_HOST_RULE = LowMetricRule()


def evaluate_low_metric_rule(
    samples: DataFrame, rule: LowMetricRule = IDLE_HOST_RULE
) -> DataFrame:
    """Evaluate the rule at every period end, returning the preceding periods' ``means`` (latest first) and ``low``.

    This is a single aggregation, so it works in both streaming and batch queries. A period end is omitted if any of
    its periods has no sample below the threshold, since no subset of those samples could have fired the rule.
    """
    value = col("value")
    exploded = _assign_periods(samples, rule).withColumn(
        "age", explode(lit(list(range(rule.periods))))
    )
    period_values = [when(col("age") == age, value) for age in range(rule.periods)]

    def all_below_threshold(array_col: str) -> Column:
        return forall(array_col, lambda x: x < rule.threshold)

    return (
        exploded.groupBy(
            rule.key,
            _period_start(col("period") + col("age") + 1, rule).alias("periodEnd"),
        )
        .agg(
            array(*map(_deterministic_mean, period_values)).alias("means"),
            array(*map(F.min, period_values)).alias("lowest"),
        )
        .filter(all_below_threshold("lowest"))
        .select(
            rule.key, "periodEnd", "means", all_below_threshold("means").alias("low")
        )
    )


def find_low_episodes(
    samples: DataFrame, rule: LowMetricRule = IDLE_HOST_RULE
) -> DataFrame:
    """Return the start, alarm and end times of each maximal run of consecutive low periods that fires the rule."""
    means = (
        _assign_periods(samples, rule)
        .groupBy(rule.key, "period")
        .agg(_deterministic_mean(col("value")).alias("mean"))
    )
    low_periods = means.filter(col("mean") < rule.threshold).drop("mean")
    # Gaps and islands: period minus rank is constant within a run of consecutive periods.
    return (
        with_skew_safe_windows(
            low_periods, [rule.key], ["period"], rank=running_sum(lit(1))
        )
        .withColumn("run", col("period") - col("rank"))
        .groupBy(rule.key, "run")
        .agg(
            _period_start(F.min("period"), rule).alias("idleFrom"),
            _period_start(F.min("period") + rule.periods, rule).alias("alarmAt"),
            _period_start(F.max("period") + 1, rule).alias("idleUntil"),
            count("*").alias("periods"),
        )
        .filter(col("periods") >= rule.periods)
        .drop("run")
    )


def _assign_periods(samples: DataFrame, rule: LowMetricRule) -> DataFrame:
    """Keep finite samples and add their period index. Spark sorts NaN above infinity, so the range excludes it too."""
    value = col(rule.value)
    period = floor(unix_seconds(rule.time) / rule.period_seconds)
    finite_samples = samples.filter((value > -math.inf) & (value < math.inf))
    return finite_samples.select(rule.key, period.alias("period"), value.alias("value"))


def _period_start(period: Column, rule: LowMetricRule) -> Column:
    return timestamp_seconds(period * rule.period_seconds)


def _deterministic_mean(value: Column) -> Column:
    """Average using a decimal sum where the values fit, so row order cannot push the mean across the threshold."""
    decimal_value = value.try_cast("decimal(38,18)")
    exact_mean = try_divide(try_sum(decimal_value).cast("double"), count(value))
    return coalesce(when(count(decimal_value) == count(value), exact_mean), avg(value))
