"""DuckDB SQL reference implementations of ``queries.layers``."""

from tallylake.queries.shared_sql import (
    DATED_EVENTS_CTE,
    HASHED_FIELDS,
    BRONZE_LINES_CTE,
    NOTIFICATION_KEYS_CTE,
    QUEUED_MESSAGES_CTE,
    DELIVERY_RECORDS_CTE,
    SILVER_FIELDS,
    TRANSACTION_FIELDS,
    bronze_field_names,
    hmac,
    json_object,
    try_parse_date,
    string_field,
    text_field,
)

_SILVER_COLUMNS_SQL = f"{', '.join(SILVER_FIELDS)}, year, month, day"

TOUCHED_PARTITIONS = f"""
WITH {NOTIFICATION_KEYS_CTE}
SELECT year, month, day, count(DISTINCT objectKey) AS files, count(DISTINCT noticeSeq) AS notices,
    max(sentAt) AS lastSentAt
FROM notice_keys WHERE namesDay GROUP BY ALL"""

REGISTER_PARTITIONS = f"""
WITH {NOTIFICATION_KEYS_CTE}, {BRONZE_LINES_CTE}
SELECT year, month, day, 'events/year=' || year || '/month=' || month || '/day=' || day || '/' AS location,
    count(transactionId) AS visibleRecords
FROM (SELECT DISTINCT year, month, day FROM notice_keys WHERE namesDay) LEFT JOIN lines USING (year, month, day)
GROUP BY year, month, day"""

BRONZE_SCAN = rf"""
WITH {BRONZE_LINES_CTE}
SELECT objectKey, lineState, {_SILVER_COLUMNS_SQL} FROM lines WHERE regexp_matches(line, '\S')"""

BRONZE_DAY_SLICE = f"""
WITH {BRONZE_LINES_CTE},
recent AS (SELECT * FROM lines WHERE epoch_us(writtenAt) >= (SELECT epoch_us(max(writtenAt)) - 86400000000 FROM lines))
SELECT {_SILVER_COLUMNS_SQL} FROM usable SEMI JOIN recent USING (year, month, day)"""

BRONZE_COMPACTION = f"""
WITH {BRONZE_LINES_CTE}
SELECT year, month, day, count(DISTINCT objectKey) AS filesBefore, count(*) AS lineCount,
    sum(strlen(line) + 1)::BIGINT AS byteCount, ceil(byteCount / 64000000)::BIGINT AS filesAfter
FROM lines GROUP BY year, month, day"""

DEDUP_TRANSACTIONS = f"""
SELECT {', '.join(TRANSACTION_FIELDS)}, messageSeq, receivedAt, count(*) OVER (PARTITION BY transactionId) AS copies
FROM transaction_events WHERE transactionId <> ''
QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY messageSeq) = 1"""

SILVER_MERGE = f"""
WITH {DATED_EVENTS_CTE}
SELECT {', '.join(f'{hmac(name)} AS {name}' if name in HASHED_FIELDS else name for name in SILVER_FIELDS)},
    substr(occurredAt, 1, 4) AS year, substr(occurredAt, 6, 2) AS month, substr(occurredAt, 9, 2) AS day,
    receivedAt >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AS inserted
FROM dated QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY inserted, messageSeq) = 1"""

SILVER_REFRESH = f"""
WITH {NOTIFICATION_KEYS_CTE}, {BRONZE_LINES_CTE}
SELECT {_SILVER_COLUMNS_SQL} FROM usable JOIN (SELECT objectKey, noticeSeq FROM notice_keys) USING (objectKey)
QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY noticeSeq, objectKey, lineNo) = 1"""

SILVER_BACKFILL = f"""
WITH {NOTIFICATION_KEYS_CTE}, {BRONZE_LINES_CTE}
SELECT transactionId, objectKey, accountId, occurredAt, amountCents, status, year, month, day
FROM first_lines ANTI JOIN (SELECT * FROM usable SEMI JOIN notice_keys USING (objectKey)) USING (transactionId)"""

SILVER_SCHEMA_EVOLUTION = f"""
WITH {BRONZE_LINES_CTE}
SELECT transactionId, occurredAt, amountCents, {string_field('doc', 'channel')} AS channel,
    {string_field('doc', 'device.kind')} AS deviceKind,
    CASE WHEN json_type(doc, '$.fxRate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast({text_field('doc', 'fxRate')} AS DOUBLE) END AS fxRate
FROM first_lines"""

BRONZE_REFILE = f"""
WITH placed AS (
    SELECT line, regexp_extract(objectKey, '(?s)^.*/') AS folder, {try_parse_date(string_field('doc', 'occurredAt'))} AS day,
        coalesce(strftime(day, 'events/year=%Y/month=%m/day=%d/'), folder) AS home
    FROM (SELECT *, {json_object('line')} AS doc FROM bronze_lines WHERE starts_with(objectKey, 'events/'))),
sides AS (SELECT *, unnest(list_distinct([folder, home])) AS side FROM placed)
SELECT side AS folder, count(*) FILTER (side = sides.folder) AS linesBefore, count(*) FILTER (side <> home) AS movedOut,
    count(*) FILTER (side <> sides.folder) AS movedIn, count(*) FILTER (side = home) AS linesAfter,
    coalesce(sum(strlen(line) + 1) FILTER (side = home), 0)::BIGINT AS bytesAfter
FROM sides GROUP BY side"""

BRONZE_RECOVERY_FROM_RAW = f"""
WITH {QUEUED_MESSAGES_CTE}, {DELIVERY_RECORDS_CTE},
items AS (
    SELECT {string_field('doc', 'transactionId')} AS transactionId, queueSeq, doc FROM queued WHERE transactionId <> ''
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY queueSeq DESC) = 1),
delivered AS (SELECT {text_field('doc', 'transactionId')} AS transactionId FROM records WHERE eventDay IS NOT NULL)
SELECT transactionId, queueSeq, {try_parse_date(text_field('doc', 'occurredAt'))} AS day,
    {', '.join(hmac(text_field('doc', name)) + ' AS ' + name for name in HASHED_FIELDS)},
    {text_field('doc', 'occurredAt')} AS occurredAt, {bronze_field_names('doc')} AS fieldNames
FROM items ANTI JOIN delivered USING (transactionId) WHERE day IS NOT NULL"""
