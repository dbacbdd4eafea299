"""Explicit schemas for the inputs and the lake's tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``parts``, then ``columns``. All fields are nullable, so bad rows load for validation."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Amounts are integer cents, credits positive and debits negative. Timestamps stay as the sender's original strings.
TRANSACTION_SCHEMA = schema(
    transactionId=STRING,
    accountId=STRING,
    customerId=STRING,
    occurredAt=STRING,
    settledAt=STRING,
    amountCents=BIGINT,
    currency=STRING,
    balanceAfterCents=BIGINT,
    balanceCurrency=STRING,
    description=STRING,
    transactionType=STRING,
    status=STRING,
    accountBic=STRING,
    counterpartyName=STRING,
    counterpartyIban=STRING,
    counterpartyBic=STRING,
    bankReference=STRING,
    eventId=STRING,
    isInternal=BOOLEAN,
)

# Values expected from senders. They are not enforced at ingestion.
TRANSACTION_TYPES = (
    "TRANSFER",
    "CASH",
    "CREDITCARD",
    "DEBITCARD",
    "FEES",
    "INTEREST",
    "PAYMENT",
)
STATUSES = ("settled", "pending", "booked", "captured", "authorised", "received")

# PII: downstream of the raw store, identifiers are pseudonymised and free-text fields are dropped.
IDENTIFIER_FIELDS = ("accountId", "customerId", "counterpartyIban")
FREE_TEXT_FIELDS = ("description", "counterpartyName", "bankReference")

DAY_PARTITION_COLUMNS = ("year", "month", "day")
DAY_PARTITION_SCHEMA = schema(year=STRING, month=STRING, day=STRING)

BRONZE_RECORD_SCHEMA = StructType(
    [field for field in TRANSACTION_SCHEMA if field.name not in FREE_TEXT_FIELDS]
)
SILVER_SCHEMA = schema(BRONZE_RECORD_SCHEMA, DAY_PARTITION_SCHEMA)
ENVELOPE_SCHEMA = schema(
    Type=STRING, MessageId=STRING, TopicArn=STRING, Message=STRING, Timestamp=STRING
)

INPUT_SCHEMAS = {
    "transaction_events": schema(
        schema(messageSeq=BIGINT, receivedAt=TIMESTAMP), TRANSACTION_SCHEMA
    ),
    "webhook_payloads": schema(requestId=BIGINT, receivedAt=TIMESTAMP, body=STRING),
    "queue_messages": schema(queueSeq=BIGINT, sentAt=TIMESTAMP, body=STRING),
    "delivery_records": schema(
        recordId=STRING, approximateArrivalTimestamp=BIGINT, data=STRING
    ),
    "bronze_lines": schema(
        objectKey=STRING, lineNo=BIGINT, writtenAt=TIMESTAMP, line=STRING
    ),
    "file_notifications": schema(noticeSeq=BIGINT, sentAt=TIMESTAMP, body=STRING),
    "host_metrics": schema(
        sampleSeq=BIGINT, instanceId=STRING, sampledAt=TIMESTAMP, cpuPercent=DOUBLE
    ),
    "field_rules": schema(ruleSet=STRING, rulesJson=STRING),
    "category_labels": schema(transactionId=STRING, category=STRING),
    "erasure_requests": schema(
        erasureId=BIGINT, customerId=STRING, requestedAt=TIMESTAMP
    ),
}

PARTITIONED_LINE_SCHEMA = schema(INPUT_SCHEMAS["bronze_lines"], DAY_PARTITION_SCHEMA)
MESSAGE_SCHEMA = schema(schema(requestId=BIGINT, receivedAt=TIMESTAMP), ENVELOPE_SCHEMA)
RAW_ITEM_SCHEMA = schema(transactionId=STRING, queueSeq=BIGINT, item=STRING)
LOAD_LOG_SCHEMA = schema(
    objectKey=STRING,
    noticeSeq=BIGINT,
    inserted=BIGINT,
    ignored=BIGINT,
    rejected=BIGINT,
    insertedCents=BIGINT,
)
ARRIVAL_SCHEMA = schema(DAY_PARTITION_SCHEMA, lineDigest=STRING, queueSeq=BIGINT)
IMPORTED_IDENTIFIER_SCHEMA = schema(
    transactionId=STRING, **dict.fromkeys(IDENTIFIER_FIELDS, STRING)
)

# Rejected records are stored unchanged with a reason. Reasons contain field names, never field values.
REJECTED_PAYLOAD_SCHEMA = schema(INPUT_SCHEMAS["webhook_payloads"], reason=STRING)
DELIVERY_ERROR_SCHEMA = schema(
    recordId=STRING, approximateArrivalTimestamp=BIGINT, reason=STRING, data=STRING
)
DEAD_LETTER_SCHEMA = schema(
    queue=STRING, seq=BIGINT, sentAt=TIMESTAMP, reason=STRING, body=STRING
)
QUARANTINED_LINE_SCHEMA = schema(INPUT_SCHEMAS["bronze_lines"], reason=STRING)
