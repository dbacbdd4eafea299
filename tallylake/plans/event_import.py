"""Backfill a lake from a typed table of historical events that never passed through the webhook."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, unix_millis

from tallylake.functions.folders import partition_values_from_time
from tallylake.functions.hashing import HashKey
from tallylake.functions.text import is_non_empty, to_base64
from tallylake.operators.dedup import (
    TRANSACTION_KEY,
    get_first_valid_events,
    filter_events_with_id,
    last_copies,
    filter_valid_events,
)
from tallylake.operators.delivery import derive_partitions
from tallylake.operators.key_screen import KeyBloomFilter
from tallylake.operators.pseudonymize import pseudonymize, require_fields
from tallylake.operators.sizing import (
    broadcast_bytes,
    estimate_size_bytes,
    gather_partitions,
)
from tallylake.plans.delivery import validate_silver_settings, quarantine_records
from tallylake.plans.refresh import refresh_gold
from tallylake.rules import FieldRules
from tallylake.schemas import (
    BRONZE_RECORD_SCHEMA,
    DAY_PARTITION_COLUMNS,
    IDENTIFIER_FIELDS,
    TRANSACTION_SCHEMA,
)
from tallylake.session import run_concurrently
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import short_lived_scratch
from tallylake.sources.table import batch_name

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def to_silver_rows(
    transactions_df: DataFrame, rules: FieldRules, key: HashKey
) -> DataFrame:
    """Pseudonymize plaintext transactions and add event date partition columns. Dropped silver columns become null."""
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in BRONZE_RECORD_SCHEMA
        if field.name in rules.dropped
    }
    valid_df = pseudonymize(transactions_df, rules, key).filter(
        col("failedField").isNull()
    )
    return valid_df.withColumns(partition_values_from_time("occurredAt") | null_columns)


def import_silver(
    events_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    batch: str | None = None,
) -> None:
    """Merge events into silver. Events are deduplicated first, so that only the retained rows are hashed."""
    validate_silver_settings(rules, key)
    with short_lived_scratch(lake.spark):
        _insert_deduplicated(
            *_split_duplicate_candidates(events_df), lake, rules, key, batch
        )


def import_events(
    events_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    batch: str | None = None,
) -> None:
    """Load events into the raw store, bronze or the errors table, silver and gold, as if they had been delivered.

    The bronze files are compressed with gzip.
    """
    validate_silver_settings(rules, key)
    batch = batch or batch_name(events_df, "events")
    item_json = to_json(struct(*TRANSACTION_SCHEMA.names), _KEEP_NULLS_OPTIONS)
    is_valid = col("failedField").isNull() & col("realDate")

    validated_df = derive_partitions(require_fields(events_df, rules.required))
    # Pseudonyms and field names double the size of a row, so they are added after the shuffle.
    repartitioned_df = gather_partitions(
        validated_df.filter(is_valid), DAY_PARTITION_COLUMNS
    )
    line_json = to_json(
        struct(
            *(name for name in TRANSACTION_SCHEMA.names if name not in rules.dropped)
        )
    )
    lines_df = derive_partitions(pseudonymize(repartitioned_df, rules, key)).withColumn(
        "line", line_json
    )
    invalid_df = validated_df.filter(~is_valid).select(
        col("messageSeq").cast("string").alias("recordId"),
        unix_millis("receivedAt").alias("approximateArrivalTimestamp"),
        to_base64(to_json(struct(item_json.alias("Message")))).alias("data"),
    )
    with short_lived_scratch(lake.spark):
        duplicate_candidates_df, unique_df = _split_duplicate_candidates(events_df)
        latest_df = last_copies(duplicate_candidates_df).unionByName(
            filter_events_with_id(unique_df)
        )
        raw_items_df = latest_df.select(
            "transactionId",
            col("messageSeq").alias("queueSeq"),
            item_json.alias("item"),
        )
        overwritten_df = _find_overwritten_identifiers(
            duplicate_candidates_df.unionByName(
                unique_df.filter(~is_non_empty("transactionId"))
            )
        )
        run_concurrently(
            lake.spark,
            lambda: lake.raw.upsert(raw_items_df, batch),
            lambda: lake.imported_identifiers.append(overwritten_df, batch),
            lambda: lake.bronze.compressing().append(lines_df, batch, regroup=False),
            lambda: quarantine_records(invalid_df, lake, rules, batch),
            lambda: _insert_deduplicated(
                duplicate_candidates_df, unique_df, lake, rules, key, batch
            ),
        )
    refresh_gold(lake)


def _split_duplicate_candidates(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into possible duplicates and events with a unique id, which need no shuffle.

    Small inputs are treated entirely as possible duplicates, because shuffling them is cheaper than splitting them.
    """
    if estimate_size_bytes(events_df) < broadcast_bytes(events_df.sparkSession):
        return events_df, events_df.limit(0)
    return KeyBloomFilter(events_df, TRANSACTION_KEY, min_rows=2).split(events_df)


def _insert_deduplicated(
    duplicate_candidates_df: DataFrame,
    unique_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    batch: str | None,
) -> None:
    def drop_incomplete(events_df: DataFrame) -> DataFrame:
        return require_fields(events_df, rules.required).filter(
            col("failedField").isNull()
        )

    deduplicated_df = get_first_valid_events(
        drop_incomplete(duplicate_candidates_df)
    ).unionByName(filter_valid_events(drop_incomplete(unique_df)))
    if lake.silver.parts():
        lake.silver.insert(to_silver_rows(deduplicated_df, rules, key), batch)
    else:
        # No join with stored ids will reshuffle the rows, so repartition them before pseudonyms double their size.
        lake.silver.insert(
            to_silver_rows(gather_partitions(deduplicated_df, ["day"]), rules, key),
            batch,
            regroup=False,
        )


def _find_overwritten_identifiers(events_df: DataFrame) -> DataFrame:
    """Return the identifiers that differ from each transaction's latest record, the only one the raw store receives."""
    columns = [*TRANSACTION_KEY, *IDENTIFIER_FIELDS]
    return (
        events_df.select(*columns)
        .distinct()
        .subtract(last_copies(events_df).select(*columns))
    )
