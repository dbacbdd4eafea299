"""Wrap webhook payloads in message envelopes, and parse envelopes back into transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import DataType

from tallylake.functions.dates import format_utc_timestamp
from tallylake.functions.json_values import (
    as_boolean,
    as_number,
    as_string,
    as_text,
    is_present,
    json_type,
)
from tallylake.functions.text import ColumnOrName, is_non_empty, deterministic_uuid
from tallylake.operators.parsing import (
    VARIANT,
    parse_json,
    typed_fields,
    build_parse_schema,
)
from tallylake.schemas import ENVELOPE_SCHEMA, STRING, TRANSACTION_SCHEMA, schema

_ID_SCHEMA = schema(transactionId=VARIANT)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (not_json, not_object, missing_id or null) and, for accepted payloads, ``transactionId``.

    Only the id is validated. It counts as missing if it is absent, null, ``""``, the number 0 or false.
    """
    payload = col("_payload")
    df = parse_json(payloads, "body", _ID_SCHEMA, "_payload")
    df = parse_json(df, when(payload.isNull(), col("body")), VARIANT, "_other")
    raw_id = payload["transactionId"]
    has_id = coalesce(
        as_string(raw_id) != "",
        as_boolean(raw_id),
        as_number(raw_id) != 0,
        is_present(raw_id),
    )
    reason = (
        when(col("_other").isNotNull(), "not_object")
        .when(payload.isNull(), "not_json")
        .when(~has_id, "missing_id")
    )
    return df.withColumns(
        {"reason": reason, "transactionId": when(has_id, as_text(raw_id))}
    ).drop("_payload", "_other")


def wrap_messages(accepted_payloads: DataFrame, topic: str) -> DataFrame:
    """Wrap the unmodified body of each accepted payload in a message envelope."""
    return accepted_payloads.select(
        "requestId",
        "receivedAt",
        lit("Notification").alias("Type"),
        deterministic_uuid(lit(topic), "requestId").alias("MessageId"),
        lit(topic).alias("TopicArn"),
        col("body").alias("Message"),
        format_utc_timestamp("receivedAt").alias("Timestamp"),
    )


def to_queue_messages(envelopes: DataFrame) -> DataFrame:
    """Serialize published envelopes into the queue messages that subscribers receive, sequenced by request id."""
    return envelopes.select(
        col("requestId").alias("queueSeq"),
        col("receivedAt").alias("sentAt"),
        to_json(struct(*ENVELOPE_SCHEMA.names)).alias("body"),
    )


def parse_envelopes(
    df: DataFrame, text: ColumnOrName, payload_type: DataType
) -> DataFrame:
    """Parse each envelope and then its message, which must be a string containing a JSON object.

    Adds ``MessageId``, ``Message``, ``payload`` (the message parsed as ``payload_type``) and ``reason``
    (bad_envelope, bad_message or null).
    """
    envelope = col("_envelope")
    df = parse_json(df, text, schema(MessageId=STRING, Message=VARIANT), "_envelope")
    df = df.withColumns(
        {"MessageId": envelope["MessageId"], "Message": as_string(envelope["Message"])}
    )
    df = parse_json(df, "Message", payload_type, "payload")
    reason = when(envelope.isNull(), "bad_envelope").when(
        col("payload").isNull(), "bad_message"
    )
    return df.withColumn("reason", reason).drop("_envelope")


def unwrap_envelopes(messages: DataFrame) -> DataFrame:
    """Parse queue messages into typed transaction columns, with the parse ``outcome`` of each message."""
    fields = typed_fields(col("payload"), TRANSACTION_SCHEMA)
    return (
        parse_envelopes(messages, "body", build_parse_schema(TRANSACTION_SCHEMA))
        .withColumns(fields)
        .select(
            "queueSeq",
            coalesce("reason", lit("ok")).alias("outcome"),
            "MessageId",
            *fields,
        )
    )


def validate_raw_messages(messages: DataFrame) -> DataFrame:
    """Add the raw store's ``transactionId`` and ``item``, and a rejection ``reason`` if a message cannot be stored.

    The store's key must be a non-empty string. The item is the unmodified message text.
    """
    transaction_id = as_string(col("payload.transactionId"))
    return parse_envelopes(messages, "body", _ID_SCHEMA).select(
        *messages.columns,
        transaction_id.alias("transactionId"),
        col("Message").alias("item"),
        coalesce("reason", when(~is_non_empty(transaction_id), "bad_id")).alias(
            "reason"
        ),
    )


def repair_envelopes(dead_letters: DataFrame) -> DataFrame:
    """Rewrap each ``body`` that holds a complete but incorrectly wrapped transaction, and record the ``fault``.

    The fault is no_envelope for a bare transaction, or nested_message if the message is an object instead of a string.
    """
    message = col("_envelope.Message")
    fault = when(message.isNull(), "no_envelope").when(
        json_type(message) == "object", "nested_message"
    )
    repaired_body = to_json(struct(coalesce(to_json(message), "body").alias("Message")))
    return (
        parse_json(dead_letters, "body", schema(Message=VARIANT), "_envelope")
        .filter(col("_envelope").isNotNull() & fault.isNotNull())
        .withColumns({"fault": fault, "body": repaired_body})
        .drop("_envelope")
    )


def to_dead_letters(
    validated_messages: DataFrame, queue: str, seq_col: str
) -> DataFrame:
    """Return messages with a ``reason`` as deduplicated dead letters. The failures are permanent, so skip retries."""
    return (
        validated_messages.filter(col("reason").isNotNull())
        .select(
            lit(queue).alias("queue"),
            col(seq_col).alias("seq"),
            "sentAt",
            "reason",
            "body",
        )
        .distinct()
    )
