"""Queries that run a streaming job until its input table is drained and return the job's stored output.

Input files are unordered, so rows are sorted beforehand for streams with first-write-wins semantics.
All streams use micro-batches of bounded size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.dates import utc_date
from tallylake.functions.folders import partition_path
from tallylake.operators.bronze import LINE_ORDER, filter_partitioned_lines
from tallylake.operators.parsing import parse_json
from tallylake.plans.dead_letters import purged_letters
from tallylake.queries.shared import read_events, scratch_lake, get_hash_key
from tallylake.rules import DEFAULT_RULES, FieldRules
from tallylake.schemas import IDENTIFIER_FIELDS, STRING, schema
from tallylake.sources.inputs import read_input, stream_for_parsing, stream_input
from tallylake.sources.lake import Lake
from tallylake.streaming import (
    balances,
    bursts,
    first_write,
    ingest,
    latest_state,
    monitoring,
    settlements,
)
from tallylake.streaming.backlog import drain_in_order
from tallylake.streaming.runner import wait_for

_BACKLOG = "backlog"
_BOOKING = (
    "messageSeq",
    "transactionId",
    "accountId",
    "occurredAt",
    "amountCents",
    "status",
)


def fan_out_stream(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Fan out queue messages to the raw store and bronze, and summarise both outputs per transaction."""
    lake = scratch_lake(spark)
    messages = stream_for_parsing(spark, data_dir, "queue_messages")
    wait_for(
        *ingest.start_fan_out(messages, lake, rules, get_hash_key(spark), drain=True)
    )
    return _summarize_subscriber_outputs(lake)


def bronze_stream(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Stream delivery records into bronze and return one row per record with its destination folder."""
    lake = scratch_lake(spark)
    records = stream_for_parsing(spark, data_dir, "delivery_records")
    wait_for(
        ingest.start_bronze_delivery(
            records, lake, rules, get_hash_key(spark), drain=True
        )
    )
    return _read_delivery_destinations(lake)


def silver_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver, refresh gold, and return spend and net flow per account and day."""
    lake = scratch_lake(spark, with_catalog=True)

    def start_query(lines: DataFrame) -> StreamingQuery:
        return ingest.start_silver_and_gold(
            lake, filter_partitioned_lines(lines), drain=True
        )

    drain_in_order(
        read_input(spark, data_dir, "bronze_lines"),
        LINE_ORDER,
        lake.checkpoint(_BACKLOG),
        start_query,
    )
    return lake.gold.account_days()


def silver_load_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, merge each file named in a notification into silver, and return the per-file load log."""
    lake = scratch_lake(spark)
    if not lake.bronze.location():
        lake.bronze.receive(
            filter_partitioned_lines(read_input(spark, data_dir, "bronze_lines"))
        )
    start_query = partial(ingest.start_notified_refresh, lake=lake, drain=True)
    drain_in_order(
        read_input(spark, data_dir, "file_notifications"),
        ["noticeSeq"],
        lake.checkpoint(_BACKLOG),
        start_query,
    )
    return lake.silver.load_log()


def dead_letter_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and expire dead letters from both queues, and return retained and purged counts per queue and day."""
    lake = scratch_lake(spark)
    queues = ("queue_messages", "file_notifications")
    messages, notifications = (
        stream_for_parsing(spark, data_dir, queue) for queue in queues
    )
    wait_for(ingest.start_dead_letter_expiry(messages, notifications, lake, drain=True))
    retained = lake.dead_letters.read().select(
        "queue", "sentAt", lit(True).alias("isKept")
    )
    dead_letters = retained.union(
        purged_letters(lake).read().select("queue", "sentAt", lit(False))
    )
    counts = [
        count_if("isKept").alias("kept"),
        count_if(~col("isKept")).alias("purged"),
    ]
    return dead_letters.groupBy("queue", utc_date("sentAt").alias("sentDay")).agg(
        *counts
    )


def idle_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms raised when a host's mean CPU is below 5 percent for two consecutive five-minute windows."""
    lake = scratch_lake(spark)
    wait_for(
        monitoring.start_low_metric_alarms(
            stream_input(spark, data_dir, "host_metrics"), lake, drain=True
        )
    )
    return _read_idle_alarms(lake)


def delivery_health_stream(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Return the hourly volume and failure rate of the delivery stream."""
    lake = scratch_lake(spark)
    records = stream_for_parsing(spark, data_dir, "delivery_records")
    wait_for(monitoring.start_delivery_health(records, lake, rules, drain=True))
    return monitoring.delivery_health_table(lake).read()


def first_write_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream and return the first event for each transaction."""
    lake = scratch_lake(spark)
    start_query = partial(
        first_write.start_first_writes, lake=lake, key=get_hash_key(spark), drain=True
    )
    drain_in_order(
        read_events(spark, data_dir).select(*_BOOKING),
        ["messageSeq"],
        lake.checkpoint(_BACKLOG),
        start_query,
    )
    return first_write.first_writes_table(lake).read()


def latest_state_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume by type and status, using each transaction's latest event."""
    lake = scratch_lake(spark)
    wait_for(
        latest_state.start_latest_state_volume(
            _stream_events(spark, data_dir), lake, drain=True
        )
    )
    return latest_state.latest_state_volume(lake)


def settlement_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match opened transactions to their settlements and classify each as matched, overdue or unmatched."""
    lake = scratch_lake(spark)
    wait_for(
        settlements.start_settlement_matching(
            _stream_events(spark, data_dir), lake, drain=True
        )
    )
    return settlements.settlement_matches_table(lake).read()


def account_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymised account's current and lowest balance."""
    lake = scratch_lake(spark)
    wait_for(
        balances.start_account_balances(
            _stream_events(spark, data_dir), lake, get_hash_key(spark), drain=True
        )
    )
    return balances.balances_table(lake).read()


def spending_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more debits for each account."""
    lake = scratch_lake(spark)
    start_query = partial(bursts.start_spending_bursts, lake=lake, drain=True)
    drain_in_order(
        read_events(spark, data_dir).select(*_BOOKING),
        ["messageSeq"],
        lake.checkpoint(_BACKLOG),
        start_query,
    )
    return bursts.spending_bursts(lake)


def _summarize_subscriber_outputs(lake: Lake) -> DataFrame:
    """Return the raw store's sequence number and status, and the bronze line count, per transaction ID."""
    raw_records = parse_json(lake.raw.read(), "item", schema(status=STRING), "record")
    bronze_lines = parse_json(
        lake.bronze.read(), "line", schema(transactionId=STRING), "record"
    )
    return (
        raw_records.select("transactionId", "queueSeq", "record.status")
        .unionByName(
            bronze_lines.select("record.transactionId"), allowMissingColumns=True
        )
        .groupBy("transactionId")
        .agg(
            F.max("queueSeq").alias("rawSeq"),
            F.max("status").alias("rawStatus"),
            count_if(col("queueSeq").isNull()).alias("bronzeLines"),
        )
    )


def _read_delivery_destinations(lake: Lake) -> DataFrame:
    """Return one row per bronze line with its folder and IDs, plus one row per failed record."""
    id_schema = schema(
        **dict.fromkeys(["transactionId", "eventId", *IDENTIFIER_FIELDS], STRING)
    )
    delivered = parse_json(lake.bronze.read(), "line", id_schema, "record").select(
        partition_path().alias("folder"), "record.*"
    )
    failed = lake.errors.read().select(
        lit("errors/").alias("folder"), col("recordId").alias("failedRecordId")
    )
    return failed.unionByName(delivered, allowMissingColumns=True)


def _read_idle_alarms(lake: Lake) -> DataFrame:
    means = col("means")
    alarms = monitoring.alarms_table(lake).read()
    return alarms.select(
        "instanceId",
        "periodEnd",
        means[0].alias("avgCpu"),
        means[1].alias("previousAvgCpu"),
    )


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "transaction_events")
