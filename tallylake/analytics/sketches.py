"""Approximate analytics using bounded-size sketches, which Spark builds on the map side and merges."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from tallylake.functions.dates import format_month
from tallylake.functions.text import is_non_empty
from tallylake.operators.bloom import (
    compute_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from tallylake.operators.dedup import TRANSACTION_KEY
from tallylake.schemas import BIGINT, DATE, schema

ACCOUNT_SKETCH_SCHEMA = schema(day=DATE, txCount=BIGINT, sketch=BinaryType())

# 2**15 HyperLogLog registers: about 16 kB per day and a standard error of 0.6 percent.
_HLL_LOG_REGISTERS = 15
# A KLL sketch of this size has a rank error below 0.1 percent.
_KLL_SIZE = 4000
# Tracking this many items bounds the error of a count at 0.1 percent of the rows.
_MAX_TRACKED_ITEMS = 2000


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of account ids for each day."""
    return (
        transactions.filter(is_non_empty("accountId"))
        .groupBy("day")
        .agg(
            count("*").alias("txCount"),
            hll_sketch_agg("accountId", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_active_accounts(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct accounts in each day's trailing windows by merging the daily sketches."""
    age = col("age")

    def estimate_accounts(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(age < days, col("sketch")))
        ).alias(f"accounts{days}")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.sum(when(age == 0, col("txCount"))).alias("txCount"),
            *map(estimate_accounts, window_days),
        )
        .filter(col("txCount").isNotNull())
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 of absolute amounts per type and currency.

    The sketch stores integers, so each quantile is an observed amount. ``percentile_approx`` would lose precision
    by converting large amounts to doubles.
    """
    group_keys = ["transactionType", "currency"]
    abs_amount = F.abs("amountCents")
    return (
        transactions.filter(col("amountCents").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("txCount"),
            F.min(abs_amount).alias("minCents"),
            kll_sketch_agg_bigint(abs_amount, _KLL_SIZE).alias("sketch"),
            F.max(abs_amount).alias("maxCents"),
        )
        .select(
            *group_keys,
            "txCount",
            "minCents",
            *(
                kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(
                    f"p{p}Cents"
                )
                for p in (50, 90, 99)
            ),
            "maxCents",
        )
    )


def find_frequent_counterparties(transactions: DataFrame) -> DataFrame:
    """Find counterparties with about 1 percent or more of a month's transactions, using a frequent-items sketch.

    The threshold is 0.75 percent to allow for sketch error: all above 1 percent are returned and none below 0.5.
    """
    min_share = 0.0075
    max_candidates = lit(math.ceil(1.5 / min_share))
    top_k = call_function(
        "approx_top_k", col("counterpartyIban"), max_candidates, lit(_MAX_TRACKED_ITEMS)
    )
    return (
        transactions.filter(is_non_empty("counterpartyIban"))
        .groupBy(format_month("day").alias("month"))
        .agg(count("*").alias("monthCount"), top_k.alias("leaders"))
        .select(
            "month",
            "monthCount",
            inline("leaders").alias("counterpartyIban", "estimatedCount"),
        )
        .filter(col("estimatedCount") >= min_share * col("monthCount"))
        .select("month", "counterpartyIban", "monthCount", "estimatedCount")
    )


def build_id_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the transaction ids, sized at 13 bits per id."""
    return build_bloom_filter(
        df,
        TRANSACTION_KEY,
        compute_block_count(df.agg(approx_count_distinct(*TRANSACTION_KEY)).first()[0]),
    )


def probe_id_bloom_filter(incoming: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybeSeen`` to rows already deduplicated by id. False means that the id is definitely new."""
    return probe_bloom_filter(
        incoming,
        TRANSACTION_KEY,
        bloom_filter.agg(F.max("blocks")).first()[0] or 1,
        bloom_filter,
    )
