"""DuckDB SQL reference implementations of ``queries.ingest``."""

from tallylake.queries.shared_sql import (
    DROPPED_FIELDS,
    HASHED_FIELDS,
    NOTIFICATION_KEYS_CTE,
    PAYLOADS_CTE,
    QUEUED_MESSAGES_CTE,
    DELIVERY_RECORDS_CTE,
    TRANSACTION_FIELDS,
    bronze_field_names,
    hmac,
    try_parse_date,
    string_field,
    text_field,
    typed_fields,
)

VALIDATE_PAYLOADS = f"""
WITH {PAYLOADS_CTE}
SELECT requestId, accepted,
    CASE WHEN try(json_type(body)) IS NULL THEN 'not_json' WHEN doc IS NULL THEN 'not_object'
         WHEN NOT accepted THEN 'missing_id' END AS reason,
    CASE WHEN accepted THEN id END AS transactionId
FROM payloads"""

UNWRAP_ENVELOPES = f"""
WITH {QUEUED_MESSAGES_CTE}
SELECT queueSeq,
    CASE WHEN envelope IS NULL THEN 'bad_envelope' WHEN doc IS NULL THEN 'bad_message' ELSE 'ok' END AS outcome,
    {text_field('envelope', 'MessageId')} AS MessageId, {typed_fields('doc', TRANSACTION_FIELDS)}
FROM queued"""

RAW_STORE_LOAD = f"""
WITH {QUEUED_MESSAGES_CTE}
SELECT {string_field('doc', 'transactionId')} AS transactionId, queueSeq, doc AS item,
    {typed_fields('doc', ['accountId', 'occurredAt', 'status'])}
FROM queued WHERE transactionId <> ''
QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY queueSeq DESC) = 1"""

RAW_UPSERT = f"""
WITH winners AS (
    SELECT *, receivedAt >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AS inBatch
    FROM transaction_events WHERE transactionId <> ''
    QUALIFY row_number() OVER (PARTITION BY transactionId, inBatch ORDER BY messageSeq DESC) = 1)
SELECT {', '.join(TRANSACTION_FIELDS)}, messageSeq,
    CASE WHEN NOT inBatch THEN 'untouched' WHEN lag(messageSeq) OVER copies IS NULL THEN 'inserted'
         ELSE 'replaced' END AS action,
    lag(status) OVER copies AS previousStatus
FROM winners
WINDOW copies AS (PARTITION BY transactionId ORDER BY inBatch)
QUALIFY lead(messageSeq) OVER copies IS NULL"""

DEAD_LETTERS = f"""
WITH {QUEUED_MESSAGES_CTE}, {NOTIFICATION_KEYS_CTE},
judged AS (
    SELECT 'raw' AS queue, queueSeq AS seq, sentAt,
        CASE WHEN envelope IS NULL THEN 'bad_envelope' WHEN doc IS NULL THEN 'bad_message'
             WHEN coalesce({string_field('doc', 'transactionId')}, '') = '' THEN 'bad_id' END AS reason, body
    FROM queued
    UNION
    SELECT 'refresh', noticeSeq, sentAt,
        CASE WHEN doc IS NULL THEN 'bad_notice'
             WHEN noticeSeq IN (SELECT noticeSeq FROM notice_keys WHERE NOT namesDay) THEN 'bad_key' END, body
    FROM notices)
SELECT *, epoch_us((SELECT max(sentAt) FROM judged)) - epoch_us(sentAt) > 14 * 86400000000 AS expired
FROM judged WHERE reason IS NOT NULL"""

DEAD_LETTER_REDRIVE = f"""
WITH {QUEUED_MESSAGES_CTE},
opened AS (
    SELECT DISTINCT queueSeq,
        CASE WHEN json_type(envelope, '$.Message') IS NULL THEN 'no_envelope'
             WHEN json_type(envelope, '$.Message') = 'OBJECT' THEN 'nested_message' END AS fault,
        CASE fault WHEN 'no_envelope' THEN {string_field('envelope', 'transactionId')}
             WHEN 'nested_message' THEN {string_field('envelope', 'Message.transactionId')}
             ELSE {string_field('doc', 'transactionId')} END AS transactionId
    FROM queued)
SELECT *, queueSeq = max(queueSeq) OVER (PARTITION BY transactionId) AS isCurrent
FROM opened WHERE transactionId <> '' QUALIFY fault IS NOT NULL"""

REQUIRE_FIELDS = """
SELECT messageSeq, transactionId, failedField IS NULL AS passed, failedField
FROM (SELECT *, CASE WHEN occurredAt IS NULL THEN 'occurredAt' WHEN accountId IS NULL THEN 'accountId'
                     WHEN amountCents IS NULL THEN 'amountCents' WHEN isInternal IS NULL THEN 'isInternal'
                END AS failedField
      FROM transaction_events)"""

HASH_FIELDS = f"""
SELECT * REPLACE ({', '.join(f'{hmac(name)} AS {name}' for name in HASHED_FIELDS)}) FROM transaction_events"""

DROP_FIELDS = f"SELECT * EXCLUDE ({', '.join(DROPPED_FIELDS)}) FROM transaction_events"

KEEP_FIELDS = f"SELECT * EXCLUDE ({', '.join(HASHED_FIELDS + DROPPED_FIELDS)}) FROM transaction_events"

PSEUDONYMIZE_TRANSACTIONS = f"""
SELECT * EXCLUDE ({', '.join(DROPPED_FIELDS)})
    REPLACE ({', '.join(f'{hmac(name)} AS {name}' for name in HASHED_FIELDS)})
FROM transaction_events WHERE occurredAt IS NOT NULL"""

DERIVE_PARTITIONS = f"""
SELECT messageSeq, substr(occurredAt, 1, 4) AS year, substr(occurredAt, 6, 2) AS month, substr(occurredAt, 9, 2) AS day,
    'events/year=' || year || '/month=' || month || '/day=' || day || '/' AS folder,
    {try_parse_date('occurredAt')} IS NOT NULL AS realDate
FROM transaction_events WHERE occurredAt IS NOT NULL"""

BRONZE_DELIVERY = f"""
WITH {DELIVERY_RECORDS_CTE}
SELECT strftime(eventDay, '%Y') AS year, strftime(eventDay, '%m') AS month, strftime(eventDay, '%d') AS day,
    {typed_fields('doc', ['transactionId', 'eventId'])},
    {', '.join(hmac(text_field('doc', name)) + ' AS ' + name for name in HASHED_FIELDS)},
    {typed_fields('doc', ['occurredAt', 'status'])}, {bronze_field_names('doc')} AS fieldNames
FROM records WHERE eventDay IS NOT NULL"""

QUARANTINE_ERRORS = f"""
WITH {DELIVERY_RECORDS_CTE}
SELECT recordId, approximateArrivalTimestamp,
    CASE WHEN NOT valid THEN 'bad_base64' WHEN envelope IS NULL THEN 'bad_envelope' WHEN doc IS NULL THEN 'bad_message'
         WHEN {text_field('doc', 'occurredAt')} IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason, data
FROM records WHERE eventDay IS NULL"""

ERROR_REPLAY = f"""
WITH {DELIVERY_RECORDS_CTE},
identified AS (SELECT *, {text_field('doc', 'transactionId')} AS transactionId FROM records)
SELECT recordId, transactionId, {hmac(text_field('doc', 'accountId'))} AS accountId,
    {text_field('doc', 'settledAt')} AS occurredAt, {try_parse_date('occurredAt')} AS day,
    coalesce(transactionId <> '', false) AND NOT EXISTS (
        SELECT 1 FROM identified delivered
        WHERE delivered.eventDay IS NOT NULL AND delivered.transactionId = failed.transactionId) AS unseen
FROM identified failed WHERE eventDay IS NULL AND day IS NOT NULL"""
