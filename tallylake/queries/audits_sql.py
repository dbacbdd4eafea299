"""DuckDB SQL reference implementations of ``queries.audits``."""

from tallylake.queries.shared_sql import (
    BRONZE_LINES_CTE,
    LOW_PERIODS_CTE,
    NOTIFICATION_KEYS_CTE,
    QUEUED_MESSAGES_CTE,
    DELIVERY_RECORDS_CTE,
    TRANSACTION_FIELDS,
    TRANSACTIONS_CTE,
    instant,
    try_parse_date,
    string_field,
    utc_date,
)

LAYER_RECONCILIATION = f"""
WITH {TRANSACTIONS_CTE},
fates AS (
    SELECT {utc_date('receivedAt')} AS receivedDay, amountCents,
        CASE WHEN row_number() OVER (PARTITION BY messageSeq) > 1 THEN 'redelivered'
             WHEN coalesce(transactionId, '') = '' THEN 'no_id' WHEN occurredAt IS NULL THEN 'no_date'
             WHEN {try_parse_date('occurredAt')} IS NULL THEN 'bad_date'
             WHEN messageSeq IN (SELECT messageSeq FROM tx) THEN 'silver' ELSE 'later_copy' END AS fate
    FROM transaction_events)
SELECT receivedDay, fate, count(*) AS rowCount, coalesce(sum(amountCents), 0)::BIGINT AS totalCents
FROM fates GROUP BY ALL"""

FAN_OUT_GAPS = f"""
WITH {QUEUED_MESSAGES_CTE}, {DELIVERY_RECORDS_CTE},
q AS (SELECT {string_field('envelope', 'MessageId')} AS MessageId, count(DISTINCT queueSeq) AS n
      FROM queued GROUP BY 1),
r AS (SELECT {string_field('envelope', 'MessageId')} AS MessageId, count(DISTINCT recordId) AS n
      FROM records GROUP BY 1)
SELECT MessageId, coalesce(q.n, 0) AS queueCopies, coalesce(r.n, 0) AS deliveryCopies,
    CASE WHEN q.n IS NULL THEN 'missing_in_queue' WHEN r.n IS NULL THEN 'missing_in_delivery'
         ELSE 'duplicated' END AS finding
FROM q FULL JOIN r USING (MessageId) WHERE MessageId <> '' AND (queueCopies <> 1 OR deliveryCopies <> 1)"""

NOTIFICATION_GAPS = f"""
WITH {NOTIFICATION_KEYS_CTE},
named AS (SELECT objectKey, count(DISTINCT noticeSeq) AS n FROM notice_keys GROUP BY 1),
kept AS (SELECT objectKey, count(*) AS n FROM bronze_lines GROUP BY 1)
SELECT objectKey, coalesce(named.n, 0) AS notices, coalesce(kept.n, 0) AS lineCount,
    CASE WHEN named.n IS NULL THEN 'never_notified' WHEN kept.n IS NULL THEN 'missing_file'
         WHEN named.n > 1 THEN 'notified_again' END AS finding
FROM named FULL JOIN kept USING (objectKey) WHERE starts_with(objectKey, 'events/') AND finding IS NOT NULL"""

BRONZE_DAY_HEALTH = rf"""
WITH {BRONZE_LINES_CTE}
SELECT year, month, day, count(*) AS lineCount, count(*) FILTER (hasId AND eventDay IS NOT NULL) AS usable,
    count(*) FILTER (hasId AND eventDay::VARCHAR <> concat_ws('-', year, month, day)) AS misfiled,
    count(*) FILTER (lineState = 'unreadable') AS unreadable, count(*) FILTER (lineState = 'mistyped') AS mistyped,
    count(*) FILTER (NOT hasId) AS withoutId, count(*) FILTER (hasId AND eventDay IS NULL) AS withoutDate
FROM (SELECT *, {try_parse_date('occurredAt')} AS eventDay,
          CASE WHEN lineState = 'ok' THEN coalesce(transactionId, '') <> '' END AS hasId
      FROM lines WHERE regexp_matches(line, '\S'))
GROUP BY year, month, day"""

_CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN r.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in ("amountCents", "occurredAt", "settledAt", "status")
)

RAW_SILVER_DRIFT = f"""
WITH {TRANSACTIONS_CTE},
latest AS (
    SELECT * FROM transaction_events WHERE transactionId <> ''
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY messageSeq DESC) = 1)
SELECT transactionId, s.messageSeq IS NOT NULL AS inSilver,
    CASE WHEN inSilver THEN concat_ws(',', {_CHANGED_FIELDS_SQL}) END AS changedFields,
    r.status AS rawStatus, s.status AS silverStatus, r.amountCents AS rawCents, s.amountCents AS silverCents
FROM latest r LEFT JOIN tx s USING (transactionId) WHERE changedFields IS DISTINCT FROM ''"""

DUPLICATE_PROFILE = f"""
SELECT transactionId, count(*) AS rowCount, count(DISTINCT struct_pack({', '.join(TRANSACTION_FIELDS)})) AS versions,
    count(DISTINCT messageSeq) - versions AS resends, rowCount - count(DISTINCT messageSeq) AS redeliveries,
    min(receivedAt) AS firstReceivedAt, max(receivedAt) AS lastReceivedAt
FROM transaction_events WHERE transactionId <> '' GROUP BY transactionId HAVING rowCount > 1"""

ARRIVAL_LATENESS = f"""
WITH {TRANSACTIONS_CTE},
grouped AS (
    SELECT strftime({utc_date('receivedAt')}, '%Y-%m') AS receivedMonth, accountBic, count(*) AS txCount,
        count(DISTINCT day) AS daysTouched, list_sort(list(({utc_date('receivedAt')} - day)::INT)) AS lags
    FROM tx GROUP BY ALL)
SELECT receivedMonth, accountBic, txCount, len(list_filter(lags, lambda lag: lag > 1)) AS lateCount, daysTouched,
    lags[ceil(0.5 * txCount)::BIGINT] AS p50Days, lags[ceil(0.95 * txCount)::BIGINT] AS p95Days,
    lags[ceil(0.99 * txCount)::BIGINT] AS p99Days, lags[-1] AS maxDays
FROM grouped"""

_INVALID_PREDICATES = {
    "transactionType": "text NOT IN ('TRANSFER', 'CASH', 'CREDITCARD', 'DEBITCARD', 'FEES', 'INTEREST', 'PAYMENT')",
    "status": "text NOT IN ('settled', 'pending', 'booked', 'captured', 'authorised', 'received')",
    "occurredAt": f"{instant('text')} IS NULL",
    "settledAt": f"{instant('text')} IS NULL",
}

SCHEMA_CONFORMANCE = "WITH once AS (SELECT DISTINCT * FROM transaction_events)" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS fieldName, count(*) AS checked, count(*) FILTER (text IS NULL) AS nullCount,
        count(*) FILTER (text = '') AS emptyCount,
        count(*) FILTER (text <> '' AND {_INVALID_PREDICATES.get(name, 'false')}) AS invalidCount
    FROM (SELECT {name}::VARCHAR AS text FROM once)""" for name in TRANSACTION_FIELDS
)

GOLD_RESTATEMENTS = f"""
WITH {TRANSACTIONS_CTE}
SELECT transactionType, day, count(*) FILTER (NOT late) AS publishedCount,
    coalesce(sum(amountCents) FILTER (NOT late), 0)::BIGINT AS publishedCents,
    count(*) AS finalCount, coalesce(sum(amountCents), 0)::BIGINT AS finalCents, max(receivedAt) AS lastChangedAt
FROM (SELECT *, {utc_date('receivedAt')} - day >= 2 AS late FROM tx)
GROUP BY transactionType, day HAVING bool_or(late)"""

IDLE_EPISODES = f"""
WITH {LOW_PERIODS_CTE},
starts AS (SELECT * FROM low a ANTI JOIN low b ON a.instanceId = b.instanceId AND b.period = a.period - 1),
ends AS (SELECT * FROM low a ANTI JOIN low b ON a.instanceId = b.instanceId AND b.period = a.period + 1)
SELECT s.instanceId, to_timestamp(s.period * 300) AS idleFrom, to_timestamp(s.period * 300 + 600) AS alarmAt,
    to_timestamp(e.period * 300 + 300) AS idleUntil, e.period - s.period + 1 AS periods
FROM starts s ASOF JOIN ends e ON s.instanceId = e.instanceId AND s.period <= e.period
WHERE e.period > s.period"""
