"""Audit queries for pipeline completeness, timeliness and host utilisation."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import quality
from tallylake.operators.metrics import find_low_episodes
from tallylake.queries.shared import (
    read_partitioned_lines,
    read_events,
    read_transactions,
)
from tallylake.sources.inputs import read_for_parsing, read_input


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily received row counts and amounts by outcome: loaded to silver, or the reason for exclusion."""
    return quality.reconcile_layers(read_events(spark, data_dir))


def fan_out_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that a subscriber missed or received more than once."""
    return quality.find_fan_out_gaps(
        read_for_parsing(spark, data_dir, "queue_messages"),
        read_for_parsing(spark, data_dir, "delivery_records"),
    )


def notification_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and orphaned file notifications."""
    return quality.find_notification_gaps(
        read_input(spark, data_dir, "bronze_lines"),
        read_input(spark, data_dir, "file_notifications"),
    )


def bronze_day_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid and incorrectly partitioned lines in each bronze day partition."""
    return quality.bronze_day_health(read_partitioned_lines(spark, data_dir))


def raw_silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that differ between the raw store and silver."""
    return quality.raw_silver_drift(read_events(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions, resends and redeliveries for each duplicated transaction id."""
    return quality.profile_duplicates(read_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transaction arrival lag in days, per bank and month."""
    return quality.arrival_lateness(read_transactions(spark, data_dir))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and invalid values for each schema field."""
    return quality.schema_conformance(read_events(spark, data_dir))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published daily volumes that were restated because of late-arriving transactions."""
    return quality.gold_restatements(read_transactions(spark, data_dir))


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the idle alarm over stored metrics to show when it would fire and how long each host stayed idle."""
    return find_low_episodes(read_input(spark, data_dir, "host_metrics"))
