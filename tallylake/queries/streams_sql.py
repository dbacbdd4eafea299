"""DuckDB SQL that reproduces the results of ``queries.streams`` after all input has been processed."""

from tallylake.queries.ingest_sql import DEAD_LETTERS
from tallylake.queries.shared_sql import (
    DATED_EVENTS_CTE,
    FLOW_MEASURES_SQL,
    HASHED_FIELDS,
    BRONZE_LINES_CTE,
    LOW_PERIODS_CTE,
    NOTIFICATION_KEYS_CTE,
    QUEUED_MESSAGES_CTE,
    DELIVERY_RECORDS_CTE,
    TOTAL_CENTS_SQL,
    TRANSACTIONS_CTE,
    TX_COUNT_SQL,
    hmac,
    try_parse_date,
    string_field,
    text_field,
    typed_fields,
    utc_date,
)

FAN_OUT_STREAM = f"""
WITH {QUEUED_MESSAGES_CTE},
routed AS (
    SELECT queueSeq, {typed_fields('doc', ['transactionId', 'status'])},
        {string_field('doc', 'transactionId')} <> '' AS toRaw,
        {try_parse_date(text_field('doc', 'occurredAt'))} IS NOT NULL AS toBronze
    FROM queued)
SELECT transactionId, max(queueSeq) FILTER (toRaw) AS rawSeq,
    arg_max_null(status, queueSeq) FILTER (toRaw) AS rawStatus, count(*) FILTER (toBronze) AS bronzeLines
FROM routed WHERE toRaw OR toBronze GROUP BY transactionId"""

BRONZE_STREAM = f"""
WITH {DELIVERY_RECORDS_CTE}
SELECT 'errors/' AS folder, recordId AS failedRecordId FROM records WHERE eventDay IS NULL
UNION ALL BY NAME
SELECT strftime(eventDay, 'events/year=%Y/month=%m/day=%d/') AS folder,
    {typed_fields('doc', ['transactionId', 'eventId'])},
    {', '.join(hmac(text_field('doc', name)) + ' AS ' + name for name in HASHED_FIELDS)}
FROM records WHERE eventDay IS NOT NULL"""

SILVER_GOLD_STREAM = f"""
WITH {BRONZE_LINES_CTE}
SELECT accountId, {try_parse_date('occurredAt')} AS day, {TX_COUNT_SQL}, {TOTAL_CENTS_SQL}, {FLOW_MEASURES_SQL} FROM first_lines GROUP BY 1, 2"""

IDLE_ALARM_STREAM = f"""
WITH {LOW_PERIODS_CTE}
SELECT b.instanceId, to_timestamp(b.period * 300 + 300) AS periodEnd, b.mean AS avgCpu, a.mean AS previousAvgCpu
FROM low a JOIN low b ON a.instanceId = b.instanceId AND b.period = a.period + 1"""

DELIVERY_HEALTH_STREAM = f"""
WITH {DELIVERY_RECORDS_CTE}
SELECT to_timestamp(floor(approximateArrivalTimestamp / 3600000) * 3600) AS hourStart, count(*) AS records,
    count(*) FILTER (eventDay IS NULL) AS failed, failed / count(*) AS failureRate,
    sum(length(data))::BIGINT AS dataChars
FROM records GROUP BY 1"""

FIRST_WRITE_STREAM = f"""
WITH {TRANSACTIONS_CTE}
SELECT transactionId, messageSeq, {hmac('accountId')} AS accountId, day, amountCents, status FROM tx"""

LATEST_STATE_GOLD_STREAM = f"""
WITH {DATED_EVENTS_CTE}
SELECT day, transactionType, status, {TX_COUNT_SQL}, {TOTAL_CENTS_SQL}
FROM (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY messageSeq DESC) = 1)
GROUP BY ALL"""

SETTLEMENT_MATCH_STREAM = """
WITH firsts AS (
    SELECT *, status = 'settled' AS settles FROM transaction_events
    WHERE transactionId <> '' AND status IN ('pending', 'authorised', 'received', 'settled')
    QUALIFY row_number() OVER (PARTITION BY transactionId, settles ORDER BY messageSeq) = 1)
SELECT o.transactionId, o.receivedAt AS openedAt, s.receivedAt AS settledReceivedAt,
    CASE WHEN s.receivedAt IS NULL THEN 'unmatched'
         WHEN epoch_us(s.receivedAt) - epoch_us(o.receivedAt) > 168 * 3600000000 THEN 'overdue'
         ELSE 'matched' END AS outcome,
    s.amountCents - o.amountCents AS changeCents
FROM firsts o LEFT JOIN firsts s ON s.transactionId = o.transactionId AND s.settles WHERE NOT o.settles"""

ACCOUNT_BALANCE_STREAM = f"""
WITH {DATED_EVENTS_CTE}
SELECT {hmac('accountId')} AS accountId, to_timestamp(instant) AS balanceAt, balanceAfterCents AS balanceCents,
    balanceCurrency, transactionId, min(balanceAfterCents) OVER (PARTITION BY dated.accountId) AS lowestCents
FROM dated WHERE dated.accountId <> '' AND balanceAfterCents IS NOT NULL AND instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dated.accountId ORDER BY instant DESC, messageSeq DESC) = 1"""

SPENDING_BURSTS_STREAM = f"""
WITH {TRANSACTIONS_CTE},
gaps AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY accountId ORDER BY instant) AS gap
    FROM tx WHERE accountId <> '' AND amountCents < 0 AND instant IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (gap >= 1800) OVER (PARTITION BY accountId ORDER BY instant) AS burst FROM gaps)
SELECT accountId, to_timestamp(min(instant)) AS burstStart, to_timestamp(max(instant)) AS burstEnd, {TX_COUNT_SQL},
    sum(-amountCents)::BIGINT AS debitCents
FROM numbered GROUP BY accountId, burst HAVING txCount >= 3"""

SILVER_LOAD_LOG_STREAM = rf"""
WITH {NOTIFICATION_KEYS_CTE}, {BRONZE_LINES_CTE},
files AS (SELECT objectKey, min(noticeSeq) AS noticeSeq FROM notice_keys GROUP BY ALL),
ranked AS (
    SELECT objectKey, lineNo,
        row_number() OVER (PARTITION BY transactionId ORDER BY noticeSeq, objectKey, lineNo) AS place
    FROM usable JOIN files USING (objectKey))
SELECT objectKey, noticeSeq, count(*) FILTER (place = 1) AS inserted, count(*) FILTER (place > 1) AS ignored,
    count(*) FILTER (place IS NULL AND regexp_matches(line, '\S')) AS rejected,
    coalesce(sum(amountCents) FILTER (place = 1), 0)::BIGINT AS insertedCents
FROM lines JOIN files USING (objectKey) LEFT JOIN ranked USING (objectKey, lineNo) GROUP BY objectKey, noticeSeq"""

DEAD_LETTER_EXPIRY_STREAM = f"""
SELECT queue, {utc_date('sentAt')} AS sentDay, count(*) FILTER (NOT expired) AS kept,
    count(*) FILTER (expired) AS purged
FROM ({DEAD_LETTERS}) GROUP BY ALL"""
