"""Convert delivery records to pseudonymized bronze lines. Bad records get a rejection reason and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    to_json,
    unbase64,
    when,
)

from tallylake.functions.dates import parse_date_prefix
from tallylake.functions.folders import partition_path, partition_values_from_time
from tallylake.functions.hashing import HashKey
from tallylake.functions.json_values import as_text, preserve_zero_fractions
from tallylake.functions.text import ColumnOrName, is_base64, to_base64, decode_utf8
from tallylake.operators.messages import parse_envelopes
from tallylake.operators.parsing import VARIANT_MAP, evaluate_once
from tallylake.operators.pseudonymize import first_missing_field, pseudonymize_record
from tallylake.rules import FieldRules
from tallylake.schemas import BIGINT, TRANSACTION_SCHEMA

EVENT_TIME = "occurredAt"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the base64 ``data`` column and add ``valid``, ``byteCount`` and ``decodedText``."""
    decoded = col("_bytes")
    return (
        evaluate_once(records, "_bytes", when(is_base64("data"), unbase64("data")))
        .withColumns(
            {
                "valid": decoded.isNotNull(),
                "byteCount": length(decoded).cast("bigint"),
                "decodedText": decode_utf8(decoded),
            }
        )
        .drop("_bytes")
    )


def validate_envelopes(
    df: DataFrame, text: ColumnOrName, rules: FieldRules
) -> DataFrame:
    """Validate envelopes for bronze, adding ``payload`` (a variant map), ``eventTime`` and a rejection ``reason``.

    The reason is the first that applies: ``bad_envelope``, ``bad_message``, ``missing_date`` or ``missing_<field>``
    for any other required field, and ``bad_date``.
    """
    payload = col("payload")
    event_time = col("eventTime")
    missing_field = first_missing_field(payload, rules)
    reason = coalesce(
        "reason",
        when(missing_field != EVENT_TIME, concat(lit("missing_"), missing_field))
        .when(event_time.isNull(), "missing_date")
        .when(parse_date_prefix(event_time).isNull(), "bad_date"),
    )
    parsed_df = parse_envelopes(df, text, VARIANT_MAP)
    return evaluate_once(
        parsed_df, "eventTime", as_text(payload[EVENT_TIME])
    ).withColumn("reason", reason)


def validate_records(records: DataFrame, rules: FieldRules) -> DataFrame:
    """Decode delivery records and apply ``validate_envelopes``. Invalid base64 is rejected as ``bad_base64``."""
    validated_df = validate_envelopes(decode_records(records), "decodedText", rules)
    reason = when(col("valid"), col("reason")).otherwise("bad_base64")
    return validated_df.select(
        *records.columns, "payload", "eventTime", reason.alias("reason")
    )


def with_bronze_lines(
    validated_df: DataFrame, rules: FieldRules, key: HashKey
) -> DataFrame:
    """Add ``line``, ``year``, ``month`` and ``day`` to validated rows. All four are null for rejected rows."""
    payload = col("payload")
    is_valid = col("reason").isNull()
    partition_cols = {
        name: when(is_valid, value)
        for name, value in partition_values_from_time("eventTime").items()
    }
    pseudonymized_df = validated_df.withColumn(
        "_record", when(is_valid, pseudonymize_record(payload, rules, key))
    )
    return pseudonymized_df.withColumns(
        {"line": to_json_line(col("_record")), **partition_cols}
    ).drop("_record")


def to_json_line(record: Column) -> Column:
    """Serialize a variant map as one JSON line. Amounts not sent as integers are never written as integers."""
    return to_json(
        preserve_zero_fractions(
            record,
            [field.name for field in TRANSACTION_SCHEMA if field.dataType == BIGINT],
        )
    )


def transform_records(records: DataFrame, rules: FieldRules, key: HashKey) -> DataFrame:
    """Return each record as ``Ok`` with its pseudonymized line in base64, or ``ProcessingFailed`` with its input data.

    Only the field rules are enforced, so any non-null event time is accepted. ``record`` is the line as a variant map.
    """
    payload = col("payload")
    record = col("record")
    is_valid = payload.isNotNull() & first_missing_field(payload, rules).isNull()
    parsed_df = parse_envelopes(decode_records(records), "decodedText", VARIANT_MAP)
    return parsed_df.withColumn(
        "record", when(is_valid, pseudonymize_record(payload, rules, key))
    ).select(
        "recordId",
        when(record.isNotNull(), "Ok").otherwise("ProcessingFailed").alias("result"),
        coalesce(to_base64(concat(to_json_line(record), lit("\n"))), "data").alias(
            "data"
        ),
        record,
    )


def derive_partitions(df: DataFrame) -> DataFrame:
    """Derive ``year``, ``month``, ``day``, ``folder`` and the ``realDate`` validity flag from the event time string."""
    return df.withColumns(partition_values_from_time(EVENT_TIME)).withColumns(
        {
            "folder": partition_path(),
            "realDate": parse_date_prefix(EVENT_TIME).isNotNull(),
        }
    )
