"""Ingestion streams for the lake's layers: fan-out, bronze delivery, and the silver and gold refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.hashing import HashKey
from tallylake.plans.dead_letters import check_both_queues, retain_dead_letters
from tallylake.plans.delivery import (
    validate_delivery_settings,
    deliver_messages,
    deliver_records,
)
from tallylake.plans.raw_store import load_raw_store
from tallylake.plans.refresh import OpenFiles, merge_lines, refresh_gold, refresh_silver
from tallylake.rules import FieldRules
from tallylake.sources.lake import Lake
from tallylake.sources.line_files import with_line_numbers
from tallylake.streaming.runner import start_stream


def start_raw_subscriber(
    messages: DataFrame, lake: Lake, drain: bool = False
) -> StreamingQuery:
    """Upsert streamed queue messages into the raw store; failures become dead letters."""
    return start_stream(
        messages,
        lake.checkpoint("raw_subscriber"),
        lambda batch_df, batch_name: load_raw_store(batch_df, lake, batch_name),
        drain,
    )


def start_bronze_subscriber(
    messages: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    drain: bool = False,
) -> StreamingQuery:
    """Append streamed queue messages to bronze as pseudonymised lines; failures go to the errors table."""
    validate_delivery_settings(rules, key)

    def deliver_batch(batch_df: DataFrame, batch_name: str) -> None:
        deliver_messages(batch_df, lake, rules, key, batch_name)

    return start_stream(
        messages, lake.checkpoint("bronze_subscriber"), deliver_batch, drain
    )


def start_fan_out(
    messages: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    drain: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the raw and bronze subscribers. Separate checkpoints let them fail and recover independently."""
    validate_delivery_settings(rules, key)
    return start_raw_subscriber(messages, lake, drain), start_bronze_subscriber(
        messages, lake, rules, key, drain
    )


def start_bronze_delivery(
    records: DataFrame, lake: Lake, rules: FieldRules, key: HashKey, drain: bool = False
) -> StreamingQuery:
    """Deliver streamed base64 records to bronze; failures go to the errors table."""
    validate_delivery_settings(rules, key)

    def deliver_batch(batch_df: DataFrame, batch_name: str) -> None:
        deliver_records(batch_df, lake, rules, key, batch_name)

    return start_stream(
        records, lake.checkpoint("bronze_delivery"), deliver_batch, drain
    )


def start_silver_and_gold(
    lake: Lake, lines: DataFrame | None = None, drain: bool = False
) -> StreamingQuery:
    """Merge new bronze files, or a stream of dated ``lines``, into silver and refresh the affected days in gold.

    Rows are deduplicated against silver itself, so duplicates are dropped and new IDs kept however late they arrive.
    A batch interrupted between the silver and gold writes is replayed: it inserts nothing and then refreshes gold.
    """
    lake.sync_catalog()
    reads_lake_bronze = lines is None
    checkpoint_name = "silver_and_gold"
    if reads_lake_bronze:
        # Compaction and erasure move bronze to a new directory, which is read from the start with a new checkpoint.
        lines = lake.bronze.stream_lines()
        checkpoint_name = f"{checkpoint_name}_{lake.bronze.generation()}"

    def merge_and_refresh(batch_df: DataFrame, _: str) -> None:
        folders = merge_lines(with_line_numbers(batch_df), lake)
        lake.sync_catalog(folders if reads_lake_bronze else ())
        refresh_gold(lake)

    return start_stream(
        lines, lake.checkpoint(checkpoint_name), merge_and_refresh, drain
    )


def start_notified_refresh(
    notifications: DataFrame,
    lake: Lake,
    open_files: OpenFiles | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Refresh silver, its load log and gold from file notifications. Run either this or ``start_silver_and_gold``.

    Streaming from bronze lists every file on each trigger, whereas this opens only the files named in notifications,
    so it suits a large bronze layer. By default, files are resolved against the lake's own bronze layer.
    """
    lake.sync_catalog()

    def merge_and_refresh(batch_df: DataFrame, _: str) -> None:
        refresh_silver(batch_df, lake, open_files)
        refresh_gold(lake)

    return start_stream(
        notifications, lake.checkpoint("notified_refresh"), merge_and_refresh, drain
    )


def start_dead_letter_expiry(
    messages: DataFrame, notifications: DataFrame, lake: Lake, drain: bool = False
) -> StreamingQuery:
    """Store dead letters from both queues, and expire them relative to the latest message in either queue."""
    validated_df = check_both_queues(messages, notifications)
    checkpoint = lake.checkpoint("dead_letters")
    return start_stream(
        validated_df,
        checkpoint,
        lambda batch_df, _: retain_dead_letters(batch_df, lake),
        drain,
    )
