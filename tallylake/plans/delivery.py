"""Delivery to bronze: each record is either written as a pseudonymized line or routed unchanged to the errors table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, unix_millis, when

from tallylake.functions.dates import parse_date_prefix
from tallylake.functions.hashing import HashKey
from tallylake.functions.json_values import as_text, set_field
from tallylake.functions.text import is_non_empty, to_base64
from tallylake.operators.dedup import TRANSACTION_KEY
from tallylake.operators.delivery import (
    EVENT_TIME,
    validate_envelopes,
    validate_records,
    with_bronze_lines,
)
from tallylake.operators.parsing import parse_json
from tallylake.operators.pseudonymize import first_missing_field
from tallylake.operators.skew import lookup
from tallylake.operators.store_joins import semi_join_stored
from tallylake.rules import FieldRules, InvalidRulesError
from tallylake.schemas import (
    BRONZE_RECORD_SCHEMA,
    DAY_PARTITION_COLUMNS,
    DELIVERY_ERROR_SCHEMA,
    STRING,
    schema,
)
from tallylake.session import cached, run_concurrently
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize
from tallylake.sources.table import batch_name


def validate_delivery_settings(rules: FieldRules, key: HashKey) -> None:
    """Fail fast, before any data is read, on settings that make delivery impossible."""
    if not isinstance(key, HashKey):
        raise ValueError("a hashing key is required")
    if not isinstance(rules, FieldRules):
        raise InvalidRulesError("field rules are required")
    if EVENT_TIME in rules.hashed + rules.dropped:
        raise InvalidRulesError(
            f"bronze is filed by {EVENT_TIME}, so the rules must keep it"
        )


def validate_silver_settings(rules: FieldRules, key: HashKey) -> None:
    """Validate the delivery settings, and also reject rules that are valid for bronze but not for silver."""
    validate_delivery_settings(rules, key)
    if "transactionId" in rules.dropped:
        raise InvalidRulesError(
            "silver is keyed by transactionId, so the rules must not drop it"
        )
    non_string_fields = [
        field.name
        for field in BRONZE_RECORD_SCHEMA
        if field.name in rules.hashed and field.dataType != STRING
    ]
    if non_string_fields:
        raise InvalidRulesError(
            f"silver cannot hold pseudonyms in {', '.join(non_string_fields)}"
        )


def deliver_records(
    records_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    batch: str | None = None,
) -> None:
    """Deliver base64 records exactly once per batch. The default batch name is derived from the content."""
    validate_delivery_settings(rules, key)
    _deliver(
        validate_records(records_df, rules),
        lake,
        rules,
        key,
        batch or batch_name(records_df, "records"),
    )


def deliver_messages(
    messages_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    batch: str,
    log_arrivals: bool = False,
) -> None:
    """Deliver queue messages. Failures are stored as delivery records, so that they can be replayed the same way.

    If ``log_arrivals`` is set, each line's ``queueSeq`` and day partition are appended to ``lake.arrivals``.
    """
    validate_delivery_settings(rules, key)
    validated_df = validate_envelopes(messages_df, "body", rules).withColumns(
        {
            "recordId": col("queueSeq").cast("string"),
            "approximateArrivalTimestamp": unix_millis("sentAt"),
            "data": to_base64("body"),
        }
    )
    _deliver(validated_df, lake, rules, key, batch, log_arrivals)


def quarantine_records(
    records_df: DataFrame, lake: Lake, rules: FieldRules, batch: str | None = None
) -> None:
    """Append the records that fail validation to the errors table, without delivering the valid ones."""
    invalid_df = validate_records(records_df, rules).filter(col("reason").isNotNull())
    lake.errors.append(invalid_df, batch or batch_name(records_df, "records"))


def replay_errors(lake: Lake, rules: FieldRules, key: HashKey) -> DataFrame:
    """Move quarantined records into bronze if their settlement time can replace a missing or invalid event time.

    Returns the replayed records as stored in bronze. ``unseen`` flags ids that were not in bronze before,
    which are the ones that the replay will add to silver.
    """
    validate_delivery_settings(rules, key)
    payload = col("payload")
    date_errors_df = (
        lake.errors.read()
        .filter(col("reason").isin("missing_date", "bad_date"))
        .drop("reason")
    )
    repairable_df = (
        validate_records(date_errors_df, rules)
        .withColumn("eventTime", as_text(payload["settledAt"]))
        .filter(parse_date_prefix("eventTime").isNotNull())
        .withColumn("payload", set_field(payload, EVENT_TIME, payload["settledAt"]))
        .withColumn("reason", first_missing_field(payload, rules))
        .filter(col("reason").isNull())
    )
    repaired_df = materialize(
        with_bronze_lines(repairable_df, rules, key).select(
            "recordId", "data", "line", *DAY_PARTITION_COLUMNS
        )
    )
    report_df = _build_replay_report(repaired_df, lake.bronze.read())
    if not repaired_df.isEmpty():
        lake.bronze.append(repaired_df, batch_name(repaired_df, "replay"))
        replayed_df = repaired_df.select("recordId", "data").distinct()
        lake.errors.rewrite(
            lambda errors_df: lookup(
                errors_df, replayed_df, ["recordId", "data"], "left_anti"
            )
        )
    return report_df


def _deliver(
    validated_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    batch: str,
    log_arrivals: bool = False,
) -> None:
    is_invalid = col("reason").isNotNull()
    routed_df = with_bronze_lines(validated_df, rules, key).withColumn(
        "data", when(is_invalid, col("data"))
    )
    columns = [
        *DELIVERY_ERROR_SCHEMA.names,
        "line",
        *DAY_PARTITION_COLUMNS,
        *(["queueSeq"] if log_arrivals else []),
    ]
    with cached(routed_df.select(*columns)) as routed_df:
        outputs = {
            lake.bronze: routed_df.filter(~is_invalid),
            lake.errors: routed_df.filter(is_invalid),
        }
        if log_arrivals:
            outputs[lake.arrivals] = routed_df.filter(~is_invalid).withColumn(
                "lineDigest", md5("line")
            )
        run_concurrently(
            lake.spark,
            *(partial(table.append, df, batch) for table, df in outputs.items()),
        )


def _build_replay_report(repaired_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    record_schema = schema(transactionId=STRING, accountId=STRING, occurredAt=STRING)
    replayed_df = parse_json(repaired_df, "line", record_schema, "record").select(
        "recordId", "record.*"
    )
    bronze_ids_df = (
        parse_json(bronze_df, "line", schema(transactionId=STRING), "record")
        .select("record.*")
        .distinct()
    )
    existing_ids_df = materialize(
        semi_join_stored(bronze_ids_df, replayed_df, TRANSACTION_KEY).withColumn(
            "seen", lit(True)
        )
    )
    return lookup(replayed_df, existing_ids_df, TRANSACTION_KEY).select(
        *replayed_df.columns,
        parse_date_prefix(EVENT_TIME).alias("day"),
        (is_non_empty("transactionId") & col("seen").isNull()).alias("unseen"),
    )
