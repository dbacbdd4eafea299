"""Approximate and machine learning queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tallylake.analytics import sketches
from tallylake.analytics.anomalies import BEHAVIOR_INPUT_COLUMNS, Habits
from tallylake.analytics.categories import MODEL_INPUT_COLUMNS, CategoryModel
from tallylake.analytics.counterparties import resolve_counterparties
from tallylake.analytics.forecast import forecast_daily_volume
from tallylake.analytics.segments import segment_accounts, compute_type_shares
from tallylake.operators.bloom import BLOOM_FILTER_SCHEMA
from tallylake.operators.dedup import (
    TRANSACTION_KEY,
    filter_events_with_id,
    last_copies,
)
from tallylake.operators.gold import VOLUME, aggregate
from tallylake.operators.pseudonymize import hash_fields
from tallylake.queries.shared import (
    read_events,
    read_transactions,
    scratch_lake,
    get_hash_key,
    split_by_arrival,
    with_hashed_accounts,
)
from tallylake.sources.inputs import read_input
from tallylake.sources.scratch import materialize


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily account sketches and use them to estimate daily, weekly and monthly active accounts."""
    sketch_table = scratch_lake(spark).table(
        "summaries/daily_accounts", sketches.ACCOUNT_SKETCH_SCHEMA
    )
    sketch_table.append(
        sketches.build_daily_account_sketches(read_transactions(spark, data_dir))
    )
    return sketches.estimate_active_accounts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transaction size per type and currency."""
    return sketches.estimate_amount_quantiles(read_transactions(spark, data_dir))


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent counterparties (heavy hitters), with pseudonymised IBANs."""
    frequent_df = sketches.find_frequent_counterparties(
        read_transactions(spark, data_dir)
    )
    return hash_fields(frequent_df, ["counterpartyIban"], get_hash_key(spark))


def approx_seen_ids(
    spark: SparkSession,
    data_dir: str,
    incoming_from: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Write a Bloom filter of ids received before ``incoming_from`` and check incoming ids using only that filter."""
    known_df, incoming_df = split_by_arrival(
        filter_events_with_id(read_events(spark, data_dir)), incoming_from
    )
    bloom_table = scratch_lake(spark).table("summaries/known_ids", BLOOM_FILTER_SCHEMA)
    bloom_table.append(sketches.build_id_bloom_filter(known_df))
    return sketches.probe_id_bloom_filter(
        incoming_df.groupBy(*TRANSACTION_KEY).agg(
            count_distinct("messageSeq").alias("copies")
        ),
        bloom_table.read(),
    )


def spend_category_model(
    spark: SparkSession, data_dir: str, predict_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on labelled transactions before ``predict_from`` and predict categories from that day on."""
    input_df = read_transactions(spark, data_dir).select(*MODEL_INPUT_COLUMNS)
    transactions_df = materialize(
        hash_fields(input_df, ["counterpartyIban"], get_hash_key(spark))
    )
    is_train = col("day") < predict_from
    model = CategoryModel.fit(
        transactions_df.filter(is_train), read_input(spark, data_dir, "category_labels")
    )
    return model.predict(transactions_df.filter(~is_train))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pseudonymised accounts into five segments by their mix of transaction types."""
    return with_hashed_accounts(
        segment_accounts(compute_type_shares(read_transactions(spark, data_dir)))
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2024, 1, 1),
    history_end: date = date(2024, 12, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily transaction counts per type, with the historical mean and actuals for comparison."""
    volume_df = aggregate(read_transactions(spark, data_dir), VOLUME)
    return forecast_daily_volume(volume_df, history_start, history_end, horizon_days)


def unusual_activity_score(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Fit per-account baselines on transactions before ``score_from`` and compute anomaly scores from that day on."""
    transactions_df = materialize(
        read_transactions(spark, data_dir).select(*BEHAVIOR_INPUT_COLUMNS)
    )
    is_train = col("day") < score_from
    return with_hashed_accounts(
        Habits.learn(transactions_df.filter(is_train)).score(
            transactions_df.filter(~is_train)
        )
    )


def counterparty_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that resolves each counterparty name in the raw store to a single entity."""
    return resolve_counterparties(
        last_copies(read_events(spark, data_dir)), get_hash_key(spark)
    )
