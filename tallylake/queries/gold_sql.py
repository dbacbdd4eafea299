"""DuckDB SQL reference implementations of ``queries.gold``."""

from tallylake.queries.shared_sql import (
    FLOW_MEASURES_SQL,
    PAYLOADS_CTE,
    TOTAL_CENTS_SQL,
    TRANSACTIONS_CTE,
    TX_COUNT_SQL,
    hmac,
    try_parse_date,
    text_field,
    typed_field,
    typed_fields,
)

_HASHED_ACCOUNT_SQL = f"{hmac('accountId')} AS accountId"

_GOLD_CTES = f"""{TRANSACTIONS_CTE},
spend AS (SELECT {_HASHED_ACCOUNT_SQL}, day, {TOTAL_CENTS_SQL}, {TX_COUNT_SQL} FROM tx GROUP BY ALL),
volume AS (SELECT transactionType, day, {TX_COUNT_SQL}, {TOTAL_CENTS_SQL} FROM tx GROUP BY ALL),
flow AS (SELECT {_HASHED_ACCOUNT_SQL}, day, {FLOW_MEASURES_SQL} FROM tx GROUP BY ALL),
stacked AS (
    SELECT 'daily_volume_by_type' AS goldTable, * RENAME (transactionType AS groupKey) FROM volume
    UNION ALL BY NAME SELECT 'daily_spend_by_account' AS goldTable, * RENAME (accountId AS groupKey) FROM spend
    UNION ALL BY NAME SELECT 'daily_net_flow_by_account' AS goldTable, * RENAME (accountId AS groupKey) FROM flow)"""


def _top_rows_sql(table: str, measure: str, key: str) -> str:
    order_by = f"day DESC, {measure} DESC NULLS LAST, {key} NULLS LAST"
    position_sql = f"row_number() OVER (ORDER BY {order_by})::INT AS position"
    return f"WITH {_GOLD_CTES} SELECT {position_sql}, * FROM {table} ORDER BY position LIMIT 1000"


DAILY_SPEND_BY_ACCOUNT = f"WITH {_GOLD_CTES} SELECT * FROM spend"
DAILY_VOLUME_BY_TYPE = f"WITH {_GOLD_CTES} SELECT * FROM volume"
DAILY_NET_FLOW_BY_ACCOUNT = f"WITH {_GOLD_CTES} SELECT * FROM flow"

TOP_DAILY_SPEND = _top_rows_sql("spend", "totalCents", "accountId")
TOP_DAILY_VOLUME = _top_rows_sql("volume", "txCount", "transactionType")
TOP_DAILY_NET_FLOW = _top_rows_sql("flow", "netCents", "accountId")

GOLD_REBUILD = f"WITH {_GOLD_CTES} SELECT * FROM stacked"

DASHBOARD_REPORTS = f"""
WITH {_GOLD_CTES},
ranked AS (
    SELECT goldTable AS report,
        row_number() OVER (PARTITION BY goldTable ORDER BY day DESC,
            CASE goldTable WHEN 'daily_spend_by_account' THEN totalCents WHEN 'daily_volume_by_type' THEN txCount
                ELSE netCents END DESC NULLS LAST, groupKey NULLS LAST)::INT AS position,
        * EXCLUDE (goldTable)
    FROM stacked)
SELECT * FROM ranked WHERE position <= 1000"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {TRANSACTIONS_CTE}
SELECT *, day IN (SELECT day FROM tx WHERE receivedAt >= TIMESTAMPTZ '2024-12-31 00:00:00+00') AS refreshed
FROM (SELECT {_HASHED_ACCOUNT_SQL}, day, {TX_COUNT_SQL}, {TOTAL_CENTS_SQL}, {FLOW_MEASURES_SQL} FROM tx GROUP BY ALL)"""

_VALID_TYPES_PREDICATE = " AND ".join(
    f"({text_field('doc', name)} IS NULL OR {typed_field('doc', name)} IS NOT NULL)"
    for name in ("amountCents", "balanceAfterCents", "isInternal")
)

LAKE_END_TO_END = f"""
WITH {PAYLOADS_CTE},
silver AS (
    SELECT {typed_fields('doc', ['accountId', 'amountCents'])}, {try_parse_date(text_field('doc', 'occurredAt'))} AS day
    FROM payloads WHERE accepted AND day IS NOT NULL AND {_VALID_TYPES_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY requestId) = 1)
SELECT {_HASHED_ACCOUNT_SQL}, day, {TX_COUNT_SQL}, {TOTAL_CENTS_SQL}, {FLOW_MEASURES_SQL} FROM silver GROUP BY ALL"""

TOP_SPENDERS_PER_DAY = f"""
WITH {TRANSACTIONS_CTE},
debits AS (
    SELECT day, {_HASHED_ACCOUNT_SQL}, sum(-amountCents)::BIGINT AS debitCents
    FROM tx WHERE amountCents < 0 AND tx.accountId <> '' GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY debitCents DESC, accountId)::INT AS position, accountId,
    debitCents, debitCents / sum(debitCents) OVER (PARTITION BY day) AS dayShare
FROM debits QUALIFY position <= 10"""

ROLLING_NET_FLOW = f"""
WITH {TRANSACTIONS_CTE},
daily AS (SELECT {_HASHED_ACCOUNT_SQL}, day, coalesce(sum(amountCents), 0)::BIGINT AS netCents FROM tx GROUP BY ALL)
SELECT d.accountId, d.day, d.netCents,
    (sum(e.netCents) FILTER (d.day - e.day < 7))::BIGINT AS net7Cents,
    (sum(e.netCents) FILTER (d.day - e.day < 30))::BIGINT AS net30Cents,
    sum(e.netCents)::BIGINT AS runningCents
FROM daily d JOIN daily e ON d.accountId IS NOT DISTINCT FROM e.accountId AND e.day <= d.day
GROUP BY d.accountId, d.day, d.netCents"""

MONTHLY_VOLUME_ROLLUP = f"""
WITH {TRANSACTIONS_CTE}
SELECT * EXCLUDE (netCents) FROM (
    SELECT currency, ['month_type', 'month', 'type', 'total'][grouping(month, transactionType) + 1] AS grain,
        month, transactionType, {TX_COUNT_SQL}, count(DISTINCT nullif(accountId, '')) AS accounts, {FLOW_MEASURES_SQL}
    FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM tx)
    GROUP BY currency, CUBE (month, transactionType))"""

CUSTOMER_RETENTION = f"""
WITH {TRANSACTIONS_CTE},
cohorts AS (SELECT customerId, date_trunc('month', min(day)) AS cohort FROM tx WHERE customerId <> '' GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohortSize FROM cohorts GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohortMonth, date_diff('month', cohort, day)::INT AS monthsSince,
    count(DISTINCT customerId) AS activeCustomers, cohortSize, activeCustomers / cohortSize AS retention
FROM tx JOIN cohorts USING (customerId) JOIN sizes USING (cohort)
GROUP BY cohortMonth, monthsSince, cohortSize"""
