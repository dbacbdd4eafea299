"""Data quality audits for records that are missing, duplicated, late or malformed across the pipeline's layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    substr,
    when,
    xxhash64,
)

from tallylake.functions.dates import (
    is_iso_timestamp,
    parse_date_prefix,
    format_month,
    utc_date,
)
from tallylake.functions.folders import partition_day, in_events_folder
from tallylake.functions.json_values import as_string
from tallylake.functions.text import ColumnOrName, is_non_empty
from tallylake.operators.bronze import validate_lines
from tallylake.operators.dedup import (
    TRANSACTION_KEY,
    get_first_valid_events,
    filter_events_with_id,
)
from tallylake.operators.delivery import decode_records
from tallylake.operators.notifications import notified_keys
from tallylake.operators.parsing import VARIANT, parse_json
from tallylake.operators.quantiles import discrete_percentile
from tallylake.schemas import (
    DAY_PARTITION_COLUMNS,
    STATUSES,
    STRING,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
    schema,
)

# A day's aggregates count as published once the following day has ended.
ON_TIME_DAYS = 1

_DRIFTING_FIELDS = ("amountCents", "occurredAt", "settledAt", "status")


def reconcile_layers(events: DataFrame) -> DataFrame:
    """Return row counts and amounts per arrival day and outcome: loaded into silver, or the reason for exclusion.

    Offsetting entries avoid joining or ranking the duplicates of a hot key: all valid messages are first counted
    as ``later_copy``, then the first valid event of each id is subtracted from that count and added to ``silver``.
    """
    outcome = (
        when(~is_non_empty("transactionId"), "no_id")
        .when(col("occurredAt").isNull(), "no_date")
        .when(parse_date_prefix("occurredAt").isNull(), "bad_date")
        .otherwise("later_copy")
    )
    base_columns = [
        utc_date("receivedAt").alias("receivedDay"),
        coalesce("amountCents", lit(0)).alias("cents"),
    ]

    def explode_entries(
        df: DataFrame, *entries: tuple[Column | str, Column | int]
    ) -> DataFrame:
        structs = [
            struct(lit(label).alias("fate"), lit(n).cast("bigint").alias("rows"))
            for label, n in entries
        ]
        return df.select("receivedDay", "cents", inline(array(*structs)))

    messages = events.groupBy(
        "messageSeq", outcome.alias("fate"), *base_columns
    ).count()
    return (
        explode_entries(messages, (col("fate"), 1), ("redelivered", col("count") - 1))
        .union(
            explode_entries(
                get_first_valid_events(events).select(*base_columns),
                ("silver", 1),
                ("later_copy", -1),
            )
        )
        .groupBy("receivedDay", "fate")
        .agg(
            F.sum("rows").alias("rowCount"),
            F.sum(col("rows") * col("cents")).alias("totalCents"),
        )
        .filter(col("rowCount") > 0)
    )


def find_fan_out_gaps(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Return the published messages that did not reach both the queue and the delivery stream exactly once."""

    def extract_message_ids(
        df: DataFrame, envelope_column: str, seq_column: ColumnOrName
    ) -> DataFrame:
        parsed = parse_json(df, envelope_column, schema(MessageId=VARIANT), "envelope")
        return parsed.select(
            as_string(col("envelope.MessageId")).alias("MessageId"), seq_column
        )

    queued = col("queueCopies")
    delivered = col("deliveryCopies")
    missing = when(queued == 0, "missing_in_queue").when(
        delivered == 0, "missing_in_delivery"
    )
    return (
        extract_message_ids(messages, "body", "queueSeq")
        .union(extract_message_ids(decode_records(records), "decodedText", lit(None)))
        .filter(is_non_empty("MessageId"))
        .groupBy("MessageId")
        .agg(
            count_distinct("queueSeq").alias("queueCopies"),
            count_if(col("queueSeq").isNull()).alias("deliveryCopies"),
        )
        .filter((queued != 1) | (delivered != 1))
        .withColumn("finding", missing.otherwise("duplicated"))
    )


def find_notification_gaps(lines: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return bronze files with missing or duplicate notifications, and notified files that do not exist."""
    notices = col("notices")
    line_count = col("lineCount")
    finding = (
        when(notices == 0, "never_notified")
        .when(line_count == 0, "missing_file")
        .when(notices > 1, "notified_again")
    )
    return (
        notified_keys(notifications)
        .unionByName(lines.select("objectKey"), allowMissingColumns=True)
        .filter(in_events_folder("objectKey"))
        .groupBy("objectKey")
        .agg(
            count_distinct("noticeSeq").alias("notices"),
            count_if(col("noticeSeq").isNull()).alias("lineCount"),
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def bronze_day_health(lines: DataFrame) -> DataFrame:
    """Count the non-blank lines in each day partition that are valid for silver, rejected (by reason) or misfiled.

    A misfiled line is valid but stored in the wrong partition, so replaying its event date would miss it.
    """
    reason = col("reason")
    conditions = {
        "usable": reason.isNull(),
        "misfiled": reason.isNull() & ~col("occurredAt").startswith(partition_day()),
        "unreadable": reason == "unreadable",
        "mistyped": reason == "mistyped",
        "withoutId": reason == "missing_id",
        "withoutDate": reason.isin("missing_date", "bad_date"),
    }
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return (
        validate_lines(lines)
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(count("*").alias("lineCount"), *counts)
    )


def raw_silver_drift(events: DataFrame) -> DataFrame:
    """Return transactions whose latest version (raw store) differs from their first valid version (silver)."""
    version = struct(*_DRIFTING_FIELDS)
    raw, silver = col("raw"), col("silver")
    valid_seq = when(parse_date_prefix("occurredAt").isNotNull(), col("messageSeq"))
    changed = concat_ws(
        ",",
        *(when(~raw[name].eqNullSafe(silver[name]), name) for name in _DRIFTING_FIELDS),
    )
    return (
        filter_events_with_id(events)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            max_by(version, "messageSeq").alias("raw"),
            min_by(version, valid_seq).alias("silver"),
        )
        .filter(~raw.eqNullSafe(silver))
        .select(
            *TRANSACTION_KEY,
            silver.isNotNull().alias("inSilver"),
            when(silver.isNotNull(), changed).alias("changedFields"),
            raw["status"].alias("rawStatus"),
            silver["status"].alias("silverStatus"),
            raw["amountCents"].alias("rawCents"),
            silver["amountCents"].alias("silverCents"),
        )
    )


def profile_duplicates(events: DataFrame) -> DataFrame:
    """Count the distinct versions, identical resends and redeliveries of each duplicated transaction id."""
    # Identify versions by 128 bits of hash to avoid shuffling long descriptions. xxhash64 skips nulls,
    # so each field is followed by a null indicator.
    hash_inputs = [
        expr
        for name in TRANSACTION_SCHEMA.names
        for expr in (col(name), col(name).isNull())
    ]
    content_hashes = [xxhash64(lit(seed), *hash_inputs) for seed in range(2)]
    row_count = F.sum("rows")
    message_count = F.sum("messages")
    version_count = count("*")
    return (
        filter_events_with_id(events)
        .groupBy(*TRANSACTION_KEY, *content_hashes)
        .agg(
            count("*").alias("rows"),
            count_distinct("messageSeq").alias("messages"),
            F.min("receivedAt").alias("first"),
            F.max("receivedAt").alias("last"),
        )
        .groupBy(*TRANSACTION_KEY)
        .agg(
            row_count.alias("rowCount"),
            version_count.alias("versions"),
            (message_count - version_count).alias("resends"),
            (row_count - message_count).alias("redeliveries"),
            F.min("first").alias("firstReceivedAt"),
            F.max("last").alias("lastReceivedAt"),
        )
        .filter(col("rowCount") > 1)
    )


def arrival_lateness(transactions: DataFrame) -> DataFrame:
    """Summarise the lag in days from event date to arrival, per arrival month and bank."""
    keys = ["receivedMonth", "accountBic"]
    # Pre-aggregation bounds each window partition to one row per event date and arrival day.
    by_lag = Window.partitionBy(*keys).orderBy("lag")
    return (
        transactions.withColumns(
            {"receivedMonth": format_month(utc_date("receivedAt")), "lag": _lag_days()}
        )
        .groupBy(*keys, "day", "lag")
        .count()
        .withColumns(
            {
                "upTo": F.sum("count").over(by_lag),
                "total": F.sum("count").over(Window.partitionBy(*keys)),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("txCount"),
            F.sum(when(col("lag") > ON_TIME_DAYS, col("count")).otherwise(0)).alias(
                "lateCount"
            ),
            count_distinct("day").alias("daysTouched"),
            *(
                discrete_percentile("lag", percent).alias(f"p{percent}Days")
                for percent in (50, 95, 99)
            ),
            F.max("lag").alias("maxDays"),
        )
    )


def gold_restatements(transactions: DataFrame) -> DataFrame:
    """Return the daily volumes restated by late-arriving data, with their published and final values."""
    on_time = _lag_days() <= ON_TIME_DAYS
    cents = coalesce("amountCents", lit(0))
    return (
        transactions.groupBy("transactionType", "day")
        .agg(
            count_if(on_time).alias("publishedCount"),
            F.sum(when(on_time, cents).otherwise(0)).alias("publishedCents"),
            count("*").alias("finalCount"),
            F.sum(cents).alias("finalCents"),
            F.max("receivedAt").alias("lastChangedAt"),
        )
        .filter(col("publishedCount") < col("finalCount"))
    )


def schema_conformance(events: DataFrame) -> DataFrame:
    """Count the messages with a null, empty or invalid value for each field of the transaction schema."""
    rules = {
        "transactionType": col("transactionType").isin(*TRANSACTION_TYPES),
        "status": col("status").isin(*STATUSES),
        "occurredAt": is_iso_timestamp("occurredAt"),
        "settledAt": is_iso_timestamp("settledAt"),
    }

    def check_field(name: str) -> Column:
        code = when(col(name).isNull(), "n")
        code = (
            code.when(col(name) == "", "e")
            if TRANSACTION_SCHEMA[name].dataType == STRING
            else code
        )
        return (code.when(~rules[name], "i") if name in rules else code).otherwise(".")

    def count_with_code(code: str) -> Column:
        matches = substr("verdicts", col("index") + 1, lit(1)) == code
        return F.sum(when(matches, col("count")).otherwise(0))

    # Encode each field's result as one character to keep the shuffle small when deduplicating redeliveries.
    codes = events.select(
        "messageSeq",
        concat(*map(check_field, TRANSACTION_SCHEMA.names)).alias("verdicts"),
    ).distinct()
    zero_count_row = events.sparkSession.range(1, numPartitions=1).select(
        lit(""), lit(0)
    )
    return (
        codes.groupBy("verdicts")
        .count()
        .union(zero_count_row)
        .select(
            "*", posexplode(lit(TRANSACTION_SCHEMA.names)).alias("index", "fieldName")
        )
        .groupBy("fieldName")
        .agg(
            F.sum("count").alias("checked"),
            count_with_code("n").alias("nullCount"),
            count_with_code("e").alias("emptyCount"),
            count_with_code("i").alias("invalidCount"),
        )
    )


def _lag_days() -> Column:
    return datediff(utc_date("receivedAt"), "day")
