"""Transaction-level queries: lifecycle, balances, payment patterns and account graphs."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import ledger, lifecycle, networks
from tallylake.queries.shared import (
    read_events,
    read_transactions,
    with_hashed_accounts,
)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each transaction's status and amount."""
    return lifecycle.status_history(read_events(spark, data_dir))


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time from occurrence to settlement by bank and transaction type."""
    return lifecycle.settlement_lag(read_events(spark, data_dir))


def unsettled_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unsettled transactions by status, currency and age band."""
    return lifecycle.unsettled_aging(read_events(spark, data_dir))


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches in each account's running balance."""
    return ledger.find_balance_mismatches(read_transactions(spark, data_dir))


def month_end_balances(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return each pseudonymised account's last known balance at every month end of ``year``."""
    return with_hashed_accounts(
        ledger.month_end_balances(read_transactions(spark, data_dir), year)
    )


def internal_transfer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the legs of each internal transfer and report whether they balance."""
    return ledger.match_internal_transfers(read_transactions(spark, data_dir)).drop(
        "day"
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly recurring payments between accounts and counterparties."""
    return ledger.find_recurring_payments(read_transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits repeated within five minutes under a different transaction ID."""
    return ledger.find_double_charges(read_transactions(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original debit and pseudonymise the account IDs."""
    return with_hashed_accounts(
        ledger.match_refunds(read_transactions(spark, data_dir))
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits far above the median for their counterparty and currency."""
    return ledger.find_amount_outliers(read_transactions(spark, data_dir))


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared customers."""
    return networks.account_groups(read_events(spark, data_dir))


def transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the internal transfer graph, weighted by amount."""
    return networks.compute_transfer_pagerank(read_transactions(spark, data_dir))


def transfer_reach(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Find accounts that funds from ``source`` (default: the most frequent sender) could have reached."""
    return networks.find_reachable_accounts(read_transactions(spark, data_dir), source)
