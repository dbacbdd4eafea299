"""Exact quantiles per group, without collecting a group's values in a single task as Spark's ``percentile`` does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallylake.operators.skew import sum_over_key, running_sum, with_skew_safe_windows


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with its row count as ``weight``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("weight"))


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count in ascending value order (``upTo``) and the group ``total`` to an integer histogram."""
    return with_skew_safe_windows(
        histogram,
        keys,
        [value_col],
        upTo=running_sum("weight"),
        total=sum_over_key("weight"),
    )


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the value at the 1-based rank ceil(percent / 100 * total).

    Use it on the output of ``with_cumulative_counts``. At 50 percent this is the median, taking the lower middle value
    for an even count.
    """
    return F.min(when(col("upTo") * 100 >= col("total") * percent, col(value_col)))
