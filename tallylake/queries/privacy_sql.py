"""DuckDB SQL equivalents of the queries in ``queries.privacy``."""

from tallylake.queries.shared_sql import (
    DROPPED_FIELDS,
    HASHED_FIELDS,
    BRONZE_LINES_CTE,
    TOTAL_CENTS_SQL,
    TRANSACTION_FIELDS,
    TRANSACTIONS_CTE,
    TX_COUNT_SQL,
    hmac,
    json_object,
)

FIELD_COVERAGE_AUDIT = f"""
SELECT field.key AS fieldName,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(field.type) END AS jsonType,
    CASE WHEN field.key = 'occurredAt' THEN 'partition-key' WHEN field.key IN {HASHED_FIELDS} THEN 'hash'
         WHEN field.key IN {DROPPED_FIELDS} THEN 'drop' WHEN field.key IN {tuple(TRANSACTION_FIELDS)} THEN 'declared'
         ELSE 'unknown' END AS coverage,
    count(*) AS payloads, min(receivedAt) AS firstSeenAt, max(receivedAt) AS lastSeenAt
FROM (SELECT receivedAt, {json_object('body')} AS doc FROM webhook_payloads), json_each(doc) AS field
GROUP BY ALL"""

RULE_USAGE = rf"""
WITH rules AS (
    SELECT ruleSet, substr(entry.key, 3) AS fieldName, json_extract_string(entry.value, '$') AS action
    FROM (SELECT ruleSet, {json_object('rulesJson')} AS doc FROM field_rules), json_each(doc) AS entry
    QUALIFY bool_and(regexp_full_match(entry.key, '\$\.\w+')
        AND coalesce(action IN ('keep', 'hash', 'drop', 'partition-key'), false)) OVER (PARTITION BY ruleSet)),
fields AS (
    SELECT field.key AS name
    FROM (SELECT {json_object('body')} AS doc FROM webhook_payloads), json_each(doc) AS field
    WHERE field.type <> 'NULL')
SELECT ruleSet, fieldName, action, count(*) FILTER (name = fieldName) AS matches,
    count(*) FILTER (name <> fieldName) AS nearMisses
FROM rules LEFT JOIN fields ON lower(name) = lower(fieldName) GROUP BY ALL"""

BRONZE_LEAK_SCAN = f"""
WITH fields AS (
    SELECT objectKey, lineNo, field.key AS fieldName,
        CASE WHEN field.type = 'VARCHAR' THEN json_extract_string(field.value, '$') ELSE '' END AS text
    FROM (SELECT *, {json_object('line')} AS doc FROM bronze_lines), json_each(doc) AS field
    WHERE starts_with(objectKey, 'events/') AND field.type <> 'NULL')
SELECT objectKey, lineNo, fieldName,
    CASE WHEN fieldName IN {DROPPED_FIELDS} THEN 'not_dropped'
         WHEN fieldName IN {HASHED_FIELDS} THEN if(regexp_full_match(text, '[0-9a-f]{{64}}'), NULL, 'not_hashed')
         WHEN regexp_matches(text, '[A-Za-z0-9]@[A-Za-z0-9]') THEN 'email' END AS finding
FROM fields WHERE finding IS NOT NULL"""

_IDEMPOTENT_HASH_SQL = ", ".join(
    f"if(regexp_full_match({name}, '[0-9a-f]{{64}}'), {name}, {hmac(name)}) AS {name}"
    for name in HASHED_FIELDS
)

BRONZE_LEAK_REPAIR = f"""
WITH {BRONZE_LINES_CTE}
SELECT year, month, day, transactionId, {_IDEMPOTENT_HASH_SQL},
    {', '.join(f'NULL::VARCHAR AS {name}' for name in DROPPED_FIELDS)}
FROM lines"""

PSEUDONYM_SPLITS = f"""
WITH {TRANSACTIONS_CTE},
written AS (
    SELECT counterpartyIban, count(*) AS txCount,
        translate(replace(counterpartyIban, ' ', ''),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM tx GROUP BY counterpartyIban)
SELECT {hmac('counterpartyIban')} AS pseudonym, {hmac('form')} AS standardPseudonym, txCount,
    count(*) OVER (PARTITION BY form) AS spellings
FROM written WHERE form <> '' QUALIFY spellings > 1"""

_QUASI_IDENTIFIERS = {
    "bank": "",
    "route": ", counterpartyBic",
    "amount": ", counterpartyBic, amountCents",
}

REIDENTIFICATION_RISK = f"WITH {TRANSACTIONS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{level}' AS knowledge, count(*) AS groupCount, coalesce(sum(n), 0)::BIGINT AS txCount,
        coalesce(sum(n) FILTER (size = 1), 0)::BIGINT AS singledOut,
        coalesce(sum(n) FILTER (size <= 4), 0)::BIGINT AS belowFive
    FROM (SELECT count(*) AS n, count(DISTINCT accountId) AS size
          FROM tx WHERE accountId <> '' GROUP BY day, transactionType, accountBic{extra_columns})"""
    for level, extra_columns in _QUASI_IDENTIFIERS.items()
)

PSEUDONYM_KEY_ROTATION = f"""
WITH {TRANSACTIONS_CTE}
SELECT {hmac('clear')} AS oldPseudonym, {hmac('clear', 'test-key-2')} AS newPseudonym,
    count(*) FILTER (place = 1) AS accountUses, count(*) FILTER (place = 2) AS customerUses,
    count(*) FILTER (place = 3) AS counterpartyUses
FROM (SELECT unnest([accountId, customerId, counterpartyIban]) AS clear, unnest([1, 2, 3]) AS place FROM tx)
WHERE clear IS NOT NULL GROUP BY clear"""

CUSTOMER_ERASURE = f"""
WITH {TRANSACTIONS_CTE},
erased AS (SELECT * FROM transaction_events SEMI JOIN erasure_requests USING (customerId) WHERE customerId <> '')
SELECT {hmac('accountId')} AS accountId, day, {TOTAL_CENTS_SQL}, {TX_COUNT_SQL}
FROM tx ANTI JOIN erased USING (transactionId) GROUP BY ALL"""
