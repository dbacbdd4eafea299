"""Gold layer queries: daily aggregates, full and incremental refreshes, and downstream reports."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.analytics import trends
from tallylake.operators.gold import (
    GOLD_TABLES,
    MEASURES,
    NET_FLOW,
    SPEND,
    VOLUME,
    aggregate,
    get_top_rows,
)
from tallylake.plans.dashboard import run_reports
from tallylake.plans.end_to_end import ingest_payloads
from tallylake.plans.event_import import to_silver_rows, import_silver
from tallylake.plans.refresh import rebuild_gold, refresh_gold
from tallylake.queries.shared import (
    INPUT_BATCH_NAME,
    read_events,
    read_transactions,
    scratch_lake,
    get_hash_key,
    split_by_arrival,
    with_hashed_accounts,
)
from tallylake.rules import DEFAULT_RULES, FieldRules
from tallylake.sources.inputs import read_for_parsing
from tallylake.sources.lake import Lake
from tallylake.sources.silver import collect_event_days


def daily_spend_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed total and transaction count per pseudonymised account and day."""
    return with_hashed_accounts(aggregate(read_transactions(spark, data_dir), SPEND))


def daily_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and signed total per transaction type and day."""
    return aggregate(read_transactions(spark, data_dir), VOLUME)


def daily_net_flow_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits, debits and net flow per pseudonymised account and day."""
    return with_hashed_accounts(aggregate(read_transactions(spark, data_dir), NET_FLOW))


def top_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 daily spend rows, ordered by day and total, both descending."""
    return get_top_rows(daily_spend_by_account(spark, data_dir), SPEND)


def top_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 daily volume rows, ordered by day and transaction count, both descending."""
    return get_top_rows(daily_volume_by_type(spark, data_dir), VOLUME)


def top_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 daily net flow rows, ordered by day and net amount, both descending."""
    return get_top_rows(daily_net_flow_by_account(spark, data_dir), NET_FLOW)


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, rebuild gold from it and return the union of the three gold tables."""
    gold = _build_lake_with_gold(spark, data_dir).gold
    return _union_gold_tables(
        {table.name: gold.read(table) for table in GOLD_TABLES}, "goldTable"
    )


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, register and run the saved reports, and return the union of their stored results."""
    return _union_gold_tables(
        run_reports(_build_lake_with_gold(spark, data_dir)), "report", "position"
    )


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = datetime(2024, 12, 31, tzinfo=UTC),
) -> DataFrame:
    """Build gold from transactions received before ``new_from``, then load the rest and refresh only affected days."""
    lake = scratch_lake(spark)
    hash_key = get_hash_key(spark)
    existing_df, _ = split_by_arrival(read_transactions(spark, data_dir), new_from)
    _, new_events_df = split_by_arrival(read_events(spark, data_dir), new_from)
    lake.silver.insert(to_silver_rows(existing_df, DEFAULT_RULES, hash_key))
    rebuild_gold(lake)
    import_silver(new_events_df, lake, DEFAULT_RULES, hash_key, "new")
    refresh_gold(lake)
    is_refreshed = (
        col("day").cast("string").isin(collect_event_days(lake.silver.read("new")))
    )
    return lake.gold.account_days().withColumn("refreshed", is_refreshed)


def lake_end_to_end(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Run the full pipeline on the webhook payloads and return gold spend and net flow per account and day."""
    lake = scratch_lake(spark)
    payloads_df = read_for_parsing(spark, data_dir, "webhook_payloads")
    ingest_payloads(
        payloads_df, lake, rules, get_hash_key(spark), batch=INPUT_BATCH_NAME
    )
    return lake.gold.account_days()


def top_spenders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten accounts by debit amount, with their share of that day's debits."""
    return trends.top_spenders_per_day(
        read_transactions(spark, data_dir), get_hash_key(spark)
    )


def rolling_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily net flow with its 7-day, 30-day and running totals."""
    return with_hashed_accounts(
        trends.rolling_net_flow(aggregate(read_transactions(spark, data_dir), NET_FLOW))
    )


def monthly_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by month and type with subtotals, per currency."""
    return trends.monthly_volume_rollup(read_transactions(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first transaction."""
    return trends.customer_retention(read_transactions(spark, data_dir))


def _build_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = scratch_lake(spark, with_catalog=True)
    import_silver(
        read_events(spark, data_dir), lake, DEFAULT_RULES, get_hash_key(spark)
    )
    rebuild_gold(lake)
    return lake


def _union_gold_tables(
    dfs_by_table: Mapping[str, DataFrame], label_column: str, *leading_columns: str
) -> DataFrame:
    """Union one DataFrame per gold table into a common schema, filling missing measures with nulls."""
    aligned_dfs = (
        dfs_by_table[table.name].select(
            lit(table.name).alias(label_column),
            *leading_columns,
            col(table.key).alias("groupKey"),
            "day",
            *(
                name if name in table.measures else lit(None).cast("bigint").alias(name)
                for name in MEASURES
            ),
        )
        for table in GOLD_TABLES
    )
    return reduce(DataFrame.union, aligned_dfs)
