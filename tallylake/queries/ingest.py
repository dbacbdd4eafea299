"""Ingestion queries: payloads, messages, the raw store, field rules and delivery to bronze."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tallylake.functions.json_values import as_text, field_names
from tallylake.operators import dedup, delivery, messages, pseudonymize
from tallylake.operators.parsing import VARIANT_MAP, parse_json
from tallylake.plans.dead_letters import collect_dead_letters, expire_dead_letters
from tallylake.plans.delivery import deliver_records, quarantine_records, replay_errors
from tallylake.plans.end_to_end import DEFAULT_TOPIC
from tallylake.plans.publish import publish_payloads
from tallylake.plans.raw_store import load_raw_store, redrive_dead_letters
from tallylake.plans.rule_sets import load_rule_sets
from tallylake.queries.shared import (
    INPUT_BATCH_NAME,
    read_events,
    scratch_lake,
    get_hash_key,
    split_by_arrival,
)
from tallylake.rules import DEFAULT_RULES, FieldRules
from tallylake.schemas import (
    BIGINT,
    DAY_PARTITION_COLUMNS,
    ENVELOPE_SCHEMA,
    IDENTIFIER_FIELDS,
    STRING,
    TRANSACTION_SCHEMA,
    schema,
)
from tallylake.sources.inputs import read_for_parsing, read_input
from tallylake.sources.lake import RAW_TABLE


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each webhook payload, with the reason if it is rejected."""
    validated_df = messages.validate_payloads(
        read_for_parsing(spark, data_dir, "webhook_payloads")
    )
    return validated_df.select(
        "requestId", col("reason").isNull().alias("accepted"), "reason", "transactionId"
    )


def webhook_publish(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish accepted payloads and return the stored envelopes with each message's transaction id and field names."""
    lake = scratch_lake(spark)
    publish_payloads(
        read_for_parsing(spark, data_dir, "webhook_payloads"),
        lake,
        topic,
        INPUT_BATCH_NAME,
    )
    published_df = parse_json(lake.messages.read(), "Message", VARIANT_MAP, "record")
    return published_df.select(
        "requestId", *ENVELOPE_SCHEMA.names, *_record_summary_columns("transactionId")
    )


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each queued message into typed transaction fields, or report why parsing failed."""
    return messages.unwrap_envelopes(
        read_for_parsing(spark, data_dir, "queue_messages")
    )


def raw_store_load(
    spark: SparkSession, data_dir: str, table: str = RAW_TABLE
) -> DataFrame:
    """Load the queue into the raw store ``table`` and return each item with its account, event time and status."""
    lake = scratch_lake(spark, raw_table=table)
    load_raw_store(
        read_for_parsing(spark, data_dir, "queue_messages"), lake, INPUT_BATCH_NAME
    )
    summary_schema = schema(accountId=STRING, occurredAt=STRING, status=STRING)
    return parse_json(lake.raw.read(), "item", summary_schema, "record").select(
        "transactionId", "queueSeq", "item", "record.*"
    )


def raw_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_from: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Load events received before ``batch_from``, upsert the rest and report the action taken for each row."""
    existing_df, batch_df = map(
        dedup.last_copies, split_by_arrival(read_events(spark, data_dir), batch_from)
    )
    table = scratch_lake(spark).upsert_table(
        "restricted/raw_events",
        schema(TRANSACTION_SCHEMA, messageSeq=BIGINT),
        dedup.TRANSACTION_KEY,
    )
    table.upsert(existing_df, "existing")
    table.upsert(batch_df, "batch")
    previous_row = col("replaced")
    action = (
        when(~col("inBatch"), "untouched")
        .when(previous_row.isNull(), "inserted")
        .otherwise("replaced")
    )
    items_df = table.read_after("batch", "status")
    return items_df.select(
        *table.columns.names,
        action.alias("action"),
        previous_row["status"].alias("previousStatus")
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter unprocessable messages from both queues and apply retention as of the latest message in either."""
    lake = scratch_lake(spark)
    queues = ("queue_messages", "file_notifications")
    collect_dead_letters(
        *(read_for_parsing(spark, data_dir, queue) for queue in queues), lake
    )
    raw_times_df, refresh_times_df = (
        read_input(spark, data_dir, queue).select("sentAt") for queue in queues
    )
    max_sent_micros = (
        raw_times_df.union(refresh_times_df)
        .agg(unix_micros(F.max("sentAt")))
        .first()[0]
    )
    return expire_dead_letters(lake, now=timestamp_micros(lit(max_sent_micros or 0)))


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue, then redrive dead letters that only lack a valid envelope into the raw store."""
    lake = scratch_lake(spark)
    load_raw_store(
        read_for_parsing(spark, data_dir, "queue_messages"), lake, INPUT_BATCH_NAME
    )
    return redrive_dead_letters(lake)


def require_fields(
    spark: SparkSession,
    data_dir: str,
    fields: tuple[str, ...] = ("occurredAt", "accountId", "amountCents", "isInternal"),
) -> DataFrame:
    """Check each event for the required fields and report the first missing field, if any."""
    validated_df = pseudonymize.require_fields(read_events(spark, data_dir), fields)
    return validated_df.select(
        "messageSeq",
        "transactionId",
        col("failedField").isNull().alias("passed"),
        "failedField",
    )


def hash_fields(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Replace each event's identifiers with pseudonyms, leaving other columns unchanged."""
    return pseudonymize.hash_fields(
        read_events(spark, data_dir), rules.hashed, get_hash_key(spark)
    )


def drop_fields(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the free-text columns from the events. Column pruning means they are never read."""
    return pseudonymize.drop_fields(read_events(spark, data_dir), rules.dropped)


def keep_fields(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Select the event fields that the rules pass through in plaintext."""
    return pseudonymize.keep_fields(read_events(spark, data_dir), rules)


def pseudonymize_transactions(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Return the events that pass the rules, with identifiers hashed and free text dropped."""
    pseudonymized_df = pseudonymize.pseudonymize(
        read_events(spark, data_dir), rules, get_hash_key(spark)
    )
    return pseudonymized_df.filter(col("failedField").isNull()).drop("failedField")


def apply_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each valid configured rule set to every payload. Invalid sets are logged with their validation error."""
    rule_sets = load_rule_sets(read_input(spark, data_dir, "field_rules"))
    payloads_df = read_for_parsing(spark, data_dir, "webhook_payloads")
    return pseudonymize.apply_rule_sets(payloads_df, rule_sets, get_hash_key(spark))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery record to text, or flag it as invalid base64."""
    decoded_df = delivery.decode_records(
        read_for_parsing(spark, data_dir, "delivery_records")
    )
    arrived_at = timestamp_millis("approximateArrivalTimestamp").alias("arrivedAt")
    return decoded_df.select(
        "recordId", arrived_at, "valid", "byteCount", "decodedText"
    )


def transform_records(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Return a result per delivery record: Ok with its pseudonymised line, or ProcessingFailed with its input data."""
    records_df = read_for_parsing(spark, data_dir, "delivery_records")
    results_df = delivery.transform_records(records_df, rules, get_hash_key(spark))
    return results_df.select(
        "recordId", "result", "data", *_record_summary_columns("accountId")
    )


def derive_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze partition for each event with a non-null event time, and flag whether it is a valid date."""
    partitions_df = delivery.derive_partitions(
        read_events(spark, data_dir).filter(col("occurredAt").isNotNull())
    )
    return partitions_df.select(
        "messageSeq", *DAY_PARTITION_COLUMNS, "folder", "realDate"
    )


def bronze_delivery(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Deliver all records and return the bronze lines read back from their partitions."""
    lake = scratch_lake(spark)
    deliver_records(
        read_for_parsing(spark, data_dir, "delivery_records"),
        lake,
        rules,
        get_hash_key(spark),
        INPUT_BATCH_NAME,
    )
    summary_columns = _record_summary_columns(
        "transactionId", "eventId", *IDENTIFIER_FIELDS, "occurredAt", "status"
    )
    return parse_json(lake.bronze.read(), "line", VARIANT_MAP, "record").select(
        *DAY_PARTITION_COLUMNS, *summary_columns
    )


def quarantine_errors(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine records that cannot be delivered to bronze and return them unchanged, with their failure reasons."""
    lake = scratch_lake(spark)
    quarantine_records(
        read_for_parsing(spark, data_dir, "delivery_records"),
        lake,
        rules,
        INPUT_BATCH_NAME,
    )
    return lake.errors.read()


def error_replay(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Deliver all records, then replay quarantined records whose settlement time can serve as the event time."""
    lake = scratch_lake(spark)
    hash_key = get_hash_key(spark)
    deliver_records(
        read_for_parsing(spark, data_dir, "delivery_records"),
        lake,
        rules,
        hash_key,
        INPUT_BATCH_NAME,
    )
    return replay_errors(lake, rules, hash_key)


def _record_summary_columns(*fields: str) -> list[Column]:
    """Return the given fields of the parsed ``record`` map as text columns, plus a column of all its field names."""
    record = col("record")
    return [
        *(as_text(record[name]).alias(name) for name in fields),
        field_names(record).alias("fieldNames"),
    ]
