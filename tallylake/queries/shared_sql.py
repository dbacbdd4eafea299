"""DuckDB SQL fragments shared by the other ``*_sql`` modules, independent of the library's own logic."""

DAY_FOLDER_PATTERN = r"^events/year=\d{4}/month=\d{2}/day=\d{2}/"

SILVER_FIELDS = """transactionId accountId customerId occurredAt settledAt amountCents currency balanceAfterCents
    balanceCurrency transactionType status accountBic counterpartyIban counterpartyBic eventId isInternal""".split()
TRANSACTION_FIELDS = """transactionId accountId customerId occurredAt settledAt amountCents currency balanceAfterCents
    balanceCurrency description transactionType status accountBic counterpartyName counterpartyIban counterpartyBic
    bankReference eventId isInternal""".split()
HASHED_FIELDS = ("accountId", "customerId", "counterpartyIban")
DROPPED_FIELDS = ("description", "counterpartyName", "bankReference")


def hmac(text: str, secret: str = "test-key") -> str:
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in secret.encode().ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({text}))))"


def try_parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') THEN try_cast(left({text}, 10) AS DATE) END"


def instant(text: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp into Unix epoch seconds."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
    parsed = rf"try_cast(regexp_replace({text}, '\.\d+', '') AS TIMESTAMPTZ)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN epoch({parsed})::BIGINT END"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def text_field(document: str, name: str) -> str:
    return f"json_extract_string({document}, '$.{name}')"


def string_field(document: str, name: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{name}') = 'VARCHAR' THEN {text_field(document, name)} END"


def typed_field(document: str, name: str) -> str:
    json_type = f"json_type({document}, '$.{name}')"
    value = text_field(document, name)
    if name.endswith("Cents"):
        return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END"
    return (
        f"CASE WHEN {json_type} = 'BOOLEAN' THEN {value} = 'true' END"
        if name == "isInternal"
        else value
    )


def typed_fields(document: str, names: list[str]) -> str:
    return ", ".join(f"{typed_field(document, name)} AS {name}" for name in names)


def join_sorted_names(names: str) -> str:
    return f"array_to_string(list_sort({names}), ',')"


def bronze_field_names(document: str) -> str:
    predicate = f"n NOT IN {DROPPED_FIELDS} AND NOT (n IN {HASHED_FIELDS} AND json_type({document}, '/' || n) = 'NULL')"
    return join_sorted_names(
        f"list_filter(json_keys({document}), lambda n: {predicate})"
    )


TX_COUNT_SQL = "count(*) AS txCount"
TOTAL_CENTS_SQL = "sum(amountCents)::BIGINT AS totalCents"
FLOW_MEASURES_SQL = """coalesce(sum(amountCents) FILTER (amountCents > 0), 0)::BIGINT AS creditCents,
    coalesce(sum(-amountCents) FILTER (amountCents < 0), 0)::BIGINT AS debitCents,
    sum(amountCents)::BIGINT AS netCents"""

DATED_EVENTS_CTE = f"""dated AS (
    SELECT *, {try_parse_date('occurredAt')} AS day, {instant('occurredAt')} AS instant
    FROM transaction_events WHERE transactionId <> '' AND day IS NOT NULL)"""

TRANSACTIONS_CTE = f"""{DATED_EVENTS_CTE},
tx AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY messageSeq) = 1)"""

PAYLOADS_CTE = f"""payloads AS (
    SELECT *, {json_object('body')} AS doc, {text_field('doc', 'transactionId')} AS id,
        coalesce(CASE json_type(doc, '$.transactionId')
            WHEN 'VARCHAR' THEN id <> '' WHEN 'BOOLEAN' THEN id = 'true' WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true
            ELSE try_cast(id AS DOUBLE) <> 0 END, false) AS accepted
    FROM webhook_payloads)"""

QUEUED_MESSAGES_CTE = f"""queued AS (
    SELECT *, {json_object(string_field('envelope', 'Message'))} AS doc
    FROM (SELECT *, {json_object('body')} AS envelope FROM queue_messages))"""

# DuckDB replaces invalid UTF-8 bytes with "?" and may drop the next byte, so `text` is exact only for valid UTF-8.
DELIVERY_RECORDS_CTE = f"""decoded AS (
    SELECT *, length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*={{0,2}}') AS valid,
        CASE WHEN valid THEN decode(from_base64(data), 'replace') END AS text
    FROM delivery_records),
records AS (
    SELECT *, {try_parse_date(text_field('doc', 'occurredAt'))} AS eventDay
    FROM (SELECT *, {json_object(string_field('envelope', 'Message'))} AS doc
          FROM (SELECT *, {json_object('text')} AS envelope FROM decoded)))"""

NOTIFICATION_KEYS_CTE = f"""notices AS (SELECT *, {json_object('body')} AS doc FROM file_notifications),
notice_keys AS (
    SELECT noticeSeq, sentAt, {string_field('entry', 's3.object.key')} AS encoded,
        CASE WHEN NOT contains(regexp_replace(encoded, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%')
            THEN try(url_decode(replace(encoded, '+', ' '))) END AS objectKey,
        regexp_extract(objectKey, 'year=([0-9]{{4}})', 1) AS year,
        regexp_extract(objectKey, 'month=([0-9]{{2}})', 1) AS month,
        regexp_extract(objectKey, 'day=([0-9]{{2}})', 1) AS day,
        coalesce(year <> '' AND month <> '' AND day <> '', false) AS namesDay
    FROM (SELECT noticeSeq, sentAt, unnest(json_extract(doc, '$.Records[*]')) AS entry FROM notices))"""

_TYPE_MISMATCH_PREDICATE = " OR ".join(
    f"({name} IS NULL AND {text_field('doc', name)} IS NOT NULL)"
    for name in ("amountCents", "balanceAfterCents", "isInternal")
)

BRONZE_LINES_CTE = f"""lines AS (
    SELECT *, substr(objectKey, 13, 4) AS year, substr(objectKey, 24, 2) AS month, substr(objectKey, 31, 2) AS day,
        {typed_fields('doc', SILVER_FIELDS)},
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN {_TYPE_MISMATCH_PREDICATE} THEN 'mistyped' ELSE 'ok' END AS lineState
    FROM (SELECT *, {json_object('line')} AS doc FROM bronze_lines)
    WHERE regexp_matches(objectKey, '{DAY_FOLDER_PATTERN}')),
usable AS (
    SELECT * FROM lines WHERE lineState = 'ok' AND transactionId <> '' AND {try_parse_date('occurredAt')} IS NOT NULL),
first_lines AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY writtenAt, objectKey, lineNo) = 1)"""

LOW_PERIODS_CTE = """low AS (
    SELECT instanceId, floor(epoch(sampledAt) / 300)::BIGINT AS period, avg(cpuPercent) AS mean
    FROM host_metrics WHERE isfinite(cpuPercent) GROUP BY ALL HAVING mean < 5)"""
