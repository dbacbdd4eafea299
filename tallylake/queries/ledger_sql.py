"""DuckDB SQL equivalents of the queries in ``queries.ledger``."""

from tallylake.queries.shared_sql import (
    TRANSACTIONS_CTE,
    hmac,
    instant,
    try_parse_date,
    utc_date,
)

STATUS_HISTORY = """
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM transaction_events WHERE transactionId <> '')
    WINDOW copies AS (PARTITION BY transactionId ORDER BY messageSeq)
    QUALIFY row_number() OVER copies = 1 OR status IS DISTINCT FROM lag(status) OVER copies
        OR amountCents IS DISTINCT FROM lag(amountCents) OVER copies)
SELECT transactionId, (row_number() OVER versions)::INT AS versionNo, status, amountCents, receivedAt AS validFrom,
    lead(receivedAt) OVER versions AS validTo, validTo IS NULL AS isCurrent
FROM changes WINDOW versions AS (PARTITION BY transactionId ORDER BY messageSeq)"""

SETTLEMENT_LAG = f"""
WITH settled AS (
    SELECT *, {instant('settledAt')} - {instant('occurredAt')} AS lag
    FROM transaction_events WHERE transactionId <> '' AND status = 'settled' AND lag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY messageSeq) = 1)
SELECT accountBic, transactionType, count(*) AS txCount, avg(lag) AS meanSeconds,
    list_sort(list(lag))[ceil(0.5 * count(*))::BIGINT] AS p50Seconds,
    list_sort(list(lag))[ceil(0.95 * count(*))::BIGINT] AS p95Seconds, max(lag) AS maxSeconds
FROM settled WHERE lag >= 0 GROUP BY accountBic, transactionType"""

UNSETTLED_AGING = f"""
WITH waiting AS (
    SELECT *, (SELECT {utc_date('max(receivedAt)')} FROM transaction_events) - {try_parse_date('occurredAt')} AS age
    FROM transaction_events
        ANTI JOIN (SELECT transactionId FROM transaction_events WHERE status = 'settled') USING (transactionId)
    WHERE transactionId <> '' QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY messageSeq DESC) = 1)
SELECT status, currency,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month'
         ELSE 'older' END AS ageBand,
    count(*) AS txCount, coalesce(sum(abs(amountCents)), 0)::BIGINT AS openCents
FROM waiting WHERE status IN ('pending', 'authorised', 'received', 'booked', 'captured') GROUP BY ALL"""

BALANCE_CONTINUITY = f"""
WITH {TRANSACTIONS_CTE}
SELECT transactionId, accountId, lag(transactionId) OVER bookings AS previousTransactionId,
    lag(balanceAfterCents) OVER bookings + amountCents AS expectedCents, balanceAfterCents,
    balanceAfterCents - expectedCents AS gapCents
FROM tx WHERE accountId <> '' AND instant IS NOT NULL
WINDOW bookings AS (PARTITION BY accountId ORDER BY instant, messageSeq)
QUALIFY currency = balanceCurrency AND gapCents <> 0"""

MONTH_END_BALANCES = f"""
WITH {TRANSACTIONS_CTE},
month_ends AS (SELECT last_day(make_date(2024, month, 1)) AS monthEnd FROM range(1, 13) AS months(month))
SELECT {hmac('accountId')} AS accountId, monthEnd, balanceAfterCents AS balanceCents, balanceCurrency, day AS asOfDay
FROM tx JOIN month_ends ON day <= monthEnd
WHERE tx.accountId <> '' AND balanceAfterCents IS NOT NULL AND instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx.accountId, monthEnd ORDER BY instant DESC, messageSeq DESC) = 1"""

_TRANSFERS_CTE = f"""{TRANSACTIONS_CTE},
leg AS (SELECT *, count(*) OVER (PARTITION BY bankReference) AS legs FROM tx WHERE isInternal AND bankReference <> ''),
transfers AS (
    SELECT bankReference, a.accountId AS fromAccountId, b.accountId AS toAccountId, b.amountCents AS transferCents,
        a.day
    FROM (SELECT * FROM leg WHERE legs = 2) a JOIN leg b USING (bankReference)
    WHERE a.amountCents < 0 AND b.amountCents = -a.amountCents
        AND a.accountId <> b.accountId AND a.accountId <> '' AND b.accountId <> '')"""

INTERNAL_TRANSFER_MATCH = f"""
WITH {_TRANSFERS_CTE}
SELECT bankReference, legs, netCents,
    CASE WHEN legs = 1 THEN 'one_leg' WHEN legs > 2 THEN 'ambiguous' WHEN transferCents IS NULL THEN 'mismatched'
         ELSE 'matched' END AS outcome, fromAccountId, toAccountId, transferCents
FROM (SELECT bankReference, legs, coalesce(sum(amountCents), 0)::BIGINT AS netCents FROM leg GROUP BY ALL)
    LEFT JOIN transfers USING (bankReference)"""

RECURRING_PAYMENTS = f"""
WITH {TRANSACTIONS_CTE},
pairs AS (
    SELECT accountId, counterpartyIban, if(amountCents > 0, 'credit', 'debit') AS direction,
        list_sort(list(DISTINCT day)) AS days, list_sort(list(abs(amountCents))) AS sizes
    FROM tx WHERE accountId <> '' AND counterpartyIban <> '' AND amountCents <> 0 GROUP BY ALL)
SELECT accountId, counterpartyIban, direction, len(days) AS paymentDays, days[1] AS firstDay, days[-1] AS lastDay,
    sizes[(len(sizes) + 1) // 2] AS typicalCents
FROM pairs WHERE len(days) >= 4
    AND 4 * len(list_filter(range(1, len(days)), lambda i: days[i + 1] - days[i] BETWEEN 25 AND 35))
        >= 3 * (len(days) - 1)"""

DOUBLE_CHARGES = f"""
WITH {TRANSACTIONS_CTE}
SELECT transactionId, lag(transactionId) OVER alike AS previousTransactionId, accountId, amountCents,
    instant - lag(instant) OVER alike AS gapSeconds
FROM tx WHERE amountCents < 0 AND accountId <> '' AND counterpartyIban <> '' AND instant IS NOT NULL
WINDOW alike AS (PARTITION BY accountId, counterpartyIban, amountCents, currency ORDER BY instant, messageSeq)
QUALIFY gapSeconds <= 300"""

# LIFO matching: pair each credit with the latest debit from which the debit and credit counts up to it are equal.
REFUND_MATCHES = f"""
WITH {TRANSACTIONS_CTE},
moves AS (
    SELECT *, dense_rank() OVER (ORDER BY accountId, counterpartyIban, currency, abs(amountCents)) AS purchase,
        row_number() OVER (ORDER BY instant, messageSeq) AS place
    FROM tx WHERE accountId <> '' AND counterpartyIban <> '' AND isInternal IS NOT TRUE AND amountCents <> 0
        AND instant IS NOT NULL),
balanced AS (
    SELECT c.*, d.transactionId AS debitTransactionId, (c.day - d.day)::INT AS daysLater, d.place AS debitPlace
    FROM moves c JOIN moves d ON c.purchase = d.purchase AND d.place <= c.place WHERE c.amountCents > 0
    QUALIFY sum(sign(d.amountCents)) OVER (PARTITION BY c.place ORDER BY d.place DESC) = 0)
SELECT transactionId, debitTransactionId, {hmac('accountId')} AS accountId, currency, amountCents AS refundCents,
    daysLater
FROM balanced QUALIFY row_number() OVER (PARTITION BY place ORDER BY debitPlace DESC) = 1"""

AMOUNT_OUTLIERS = f"""
WITH {TRANSACTIONS_CTE},
debits AS (
    SELECT transactionId, counterpartyIban, currency, -amountCents AS debitCents,
        quantile_disc(-amountCents, 0.5) OVER peers AS medianCents
    FROM tx WHERE counterpartyIban <> '' AND amountCents < 0
    WINDOW peers AS (PARTITION BY counterpartyIban, currency) QUALIFY count(*) OVER peers >= 10)
SELECT *, quantile_disc(abs(debitCents - medianCents), 0.5) OVER peers AS deviationCents
FROM debits WINDOW peers AS (PARTITION BY counterpartyIban, currency)
QUALIFY deviationCents > 0 AND debitCents - medianCents > 10 * deviationCents"""

CUSTOMER_ACCOUNT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT accountId, customerId FROM transaction_events WHERE accountId <> '' AND customerId <> ''),
connected(accountId, other) AS (
    SELECT accountId, accountId FROM links
    UNION
    SELECT c.accountId, b.accountId
    FROM connected c JOIN links a ON a.accountId = c.other JOIN links b USING (customerId))
SELECT c.accountId, min(other) AS groupId, count(DISTINCT other) AS accounts, count(DISTINCT customerId) AS customers
FROM connected c JOIN links ON links.accountId = c.other GROUP BY c.accountId"""

TRANSFER_RANK = f"""
WITH RECURSIVE {_TRANSFERS_CTE},
accounts AS (
    SELECT accountId, sum(received)::BIGINT AS inCents, sum(sent)::BIGINT AS outCents, count(*) OVER () AS n
    FROM (SELECT unnest([fromAccountId, toAccountId]) AS accountId, unnest([0, transferCents]) AS received,
              unnest([transferCents, 0]) AS sent FROM transfers)
    GROUP BY accountId),
shares AS (
    SELECT fromAccountId AS giver, toAccountId AS taker, transferCents / outCents AS part
    FROM transfers JOIN accounts ON accountId = fromAccountId
    UNION ALL SELECT accountId, accountId, 0 FROM accounts),
scores(step, accountId, score) AS (
    SELECT 0, accountId, 1 / n FROM accounts
    UNION ALL
    SELECT step + 1, taker, (0.15 + 0.85 * any_value(unspent)) / n + 0.85 * sum(score * part)
    FROM (SELECT *, sum(if(outCents = 0, score, 0)) OVER () AS unspent FROM scores JOIN accounts USING (accountId))
        JOIN shares ON giver = accountId
    WHERE step < 20 GROUP BY step, taker, n)
SELECT accountId, score, inCents, outCents FROM scores JOIN accounts USING (accountId) WHERE step = 20"""

TRANSFER_REACH = f"""
WITH RECURSIVE {_TRANSFERS_CTE},
busiest AS (SELECT fromAccountId FROM transfers GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
reached(sourceAccountId, accountId, day) AS (
    SELECT fromAccountId, toAccountId, day FROM transfers JOIN busiest USING (fromAccountId)
    UNION
    SELECT sourceAccountId, toAccountId, t.day
    FROM reached r JOIN transfers t ON fromAccountId = accountId AND t.day >= r.day)
SELECT accountId, sourceAccountId, min(day) AS earliestDay
FROM reached WHERE accountId <> sourceAccountId GROUP BY ALL"""
