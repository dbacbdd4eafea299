"""Tests that streams match batch results across micro-batch boundaries and failures. All inputs are synthetic."""

from contextlib import contextmanager
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tallylake import DEFAULT_RULES, FieldRules
from tallylake.operators.gold import SPEND
from tallylake.operators.sizing import BATCH_BYTES_PER_CORE, estimate_size_bytes
from tallylake.plans.delivery import deliver_records
from tallylake.queries import streams, streams_sql
from tallylake.sources.bronze import Bronze
from tallylake.sources.catalog import BRONZE_TABLE
from tallylake.sources.gold import GoldStore
from tallylake.sources.inputs import read_input, stream_input
from tallylake.sources.scratch import new_scratch_folder
from tallylake.sources.table import UpsertTable
from tallylake.streaming import ingest
from tallylake.streaming.balances import balances_table
from tallylake.streaming.runner import wait_for
from tests.support import (
    KEY,
    START,
    SimulatedCrash,
    assert_matches_sql,
    read_data_files,
    event,
    frame,
    read_input_rows,
    local_path,
    collect_as_map,
    make_message,
    make_notification,
    object_key,
    record,
    settings,
    stopping_at,
    transaction,
    values,
    write_tables,
)

LOAD_LOG = "silver_load_log_stream"

# Input table and sort columns for each stream. Without sort columns, rows arrive in random order.
INPUT_AND_ORDER = {
    "fan_out_stream": ("queue_messages", []),
    "bronze_stream": ("delivery_records", []),
    "silver_gold_stream": ("bronze_lines", ["writtenAt", "objectKey", "lineNo"]),
    "idle_alarm_stream": ("host_metrics", []),
    "delivery_health_stream": ("delivery_records", []),
    "first_write_stream": ("transaction_events", ["messageSeq"]),
    "latest_state_gold_stream": ("transaction_events", []),
    "settlement_match_stream": ("transaction_events", []),
    "account_balance_stream": ("transaction_events", []),
    "spending_bursts_stream": ("transaction_events", ["messageSeq"]),
}


@pytest.fixture
def resume(spark, lake, tmp_path):
    """Return a function that appends input rows and reruns a streaming query on the same lake and checkpoints."""

    def run(query, **tables):
        with patch.object(streams, "scratch_lake", return_value=lake):
            return query(spark, write_tables(tmp_path / "input", **tables))

    return run


@contextmanager
def watching_batches(stop_after: int | None = None):
    """Record written batch IDs and crash before Spark commits, on write number `stop_after` or every write if None."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_ids = []

    def patched_foreach_batch(writer, write_batch):
        def write_and_maybe_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if stop_after in (None, len(batch_ids)):
                raise SimulatedCrash("stopped by the test")

        return original_foreach_batch(writer, write_and_maybe_crash)

    with patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch):
        yield batch_ids


@contextmanager
def stopping_after_a_batch():
    with watching_batches(), pytest.raises(Exception, match="by the test"):
        yield


@pytest.mark.parametrize("name", INPUT_AND_ORDER)
def test_stream_matches_sql_after_restarts_and_batch_replay(odd_dir, resume, name):
    table, sort_columns = INPUT_AND_ORDER[name]
    query = getattr(streams, name)
    rows = sorted(
        read_input_rows(odd_dir, table),
        key=lambda row: [row[column] for column in sort_columns],
    )
    batch_size = len(rows) // 3
    resume(query, **{table: rows[:batch_size]})
    with stopping_after_a_batch():
        resume(query, **{table: rows[batch_size:-batch_size]})
    assert_matches_sql(
        resume(query, **{table: rows[-batch_size:]}),
        odd_dir,
        getattr(streams_sql, name.upper()),
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, lake, resume, tmp_path):
    for seq in (3, 2, 1):
        write_tables(
            tmp_path / "input", transaction_events=[event(seq, balanceAfterCents=seq)]
        )
    with settings(spark, {BATCH_BYTES_PER_CORE: 1}):
        assert values(
            resume(streams.account_balance_stream), "balanceCents", "lowestCents"
        ) == [(3, 1)]
    assert balances_table(lake).log.read().count() == 3


@pytest.mark.parametrize(
    "name",
    ["silver_gold_stream", "first_write_stream", "spending_bursts_stream", LOAD_LOG],
)
def test_deduplication_keeps_first_record_with_out_of_order_files_and_restart(
    spark, odd_dir, resume, tmp_path, name
):
    table = "file_notifications" if name == LOAD_LOG else INPUT_AND_ORDER[name][0]
    rows = read_input_rows(odd_dir, table)
    input_dir = tmp_path / "input"
    for file_index in range(3):
        write_tables(input_dir, **{table: rows[file_index::3]})
    if name == LOAD_LOG:
        write_tables(input_dir, bronze_lines=read_input_rows(odd_dir, "bronze_lines"))
    bytes_per_core = (
        estimate_size_bytes(read_input(spark, str(input_dir), table))
        // (3 * spark.sparkContext.defaultParallelism)
        + 1
    )
    with settings(spark, {BATCH_BYTES_PER_CORE: bytes_per_core}), watching_batches(
        stop_after=2
    ) as batch_ids:
        with pytest.raises(Exception, match="by the test"):
            resume(getattr(streams, name))
        result_df = resume(getattr(streams, name))
    assert batch_ids == [0, 1, 1, 2]
    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


def test_valid_messages_alone_trigger_permanent_purge_of_expired_dead_letters(
    spark, lake, resume
):
    def make_valid_notification(seq: int, **extra_delay) -> dict:
        return make_notification(seq, sentAt=START + timedelta(days=14, **extra_delay))

    def run_expiry(messages: list[dict], notifications: list[dict]) -> list[tuple]:
        result_df = resume(
            streams.dead_letter_expiry_stream,
            queue_messages=messages,
            file_notifications=notifications,
        )
        return values(result_df, "queue", "kept", "purged")

    old_message = make_message(0, body="old text")
    recent_message = make_message(60, body="recent text")
    assert run_expiry(
        [old_message, old_message, recent_message], [make_valid_notification(1)]
    ) == [("raw", 2, 0)]
    with stopping_after_a_batch():
        run_expiry([], [make_valid_notification(2, microseconds=1)])
    assert run_expiry(
        [old_message, make_message(-1, body="expired on arrival")], []
    ) == [("raw", 1, 2)]
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(
        lake.dead_letters.path
    )
    assert values(all_files_df, "body") == ["recent text"]


@pytest.mark.parametrize(
    ("step", "stored"),
    [((UpsertTable, "upsert"), (0, 1)), ((Bronze, "append"), (1, 0))],
)
def test_subscriber_fails_and_resumes_without_blocking_the_other(
    lake, resume, step, stored
):
    with stopping_at(*step):
        resume(
            streams.fan_out_stream,
            queue_messages=[make_message(1, transaction(status="pending"))],
        )
    assert (lake.raw.read().count(), lake.bronze.read().count()) == stored
    result_df = resume(
        streams.fan_out_stream, queue_messages=[make_message(2, transaction("t2"))]
    )
    assert values(result_df) == [("t1", 1, "pending", 1), ("t2", 2, "settled", 1)]


def test_silver_gold_stream_handles_empty_bronze_gold_failure_and_compaction(sql_lake):
    def deliver_and_drain(*transactions: dict) -> None:
        records_df = frame(
            "delivery_records", [record(n, txn) for n, txn in enumerate(transactions)]
        )
        deliver_records(records_df, sql_lake, DEFAULT_RULES, KEY)
        wait_for(ingest.start_silver_and_gold(sql_lake, drain=True))

    deliver_and_drain()
    deliver_and_drain(transaction(), transaction("t0", amountCents="12"))
    with stopping_at(GoldStore, "refresh"):
        deliver_and_drain(
            transaction(amountCents=1),
            transaction("a year late", occurredAt="2023-03-15"),
        )
    assert (sql_lake.silver.read().count(), sql_lake.gold.read(SPEND).count()) == (2, 1)
    deliver_and_drain()
    assert collect_as_map(sql_lake.gold.read(SPEND), "day", "txCount") == {
        date(2023, 3, 15): 1,
        date(2024, 3, 15): 1,
    }
    sql_lake.bronze.compact()
    deliver_and_drain(transaction("t2"))
    assert collect_as_map(sql_lake.gold.read(SPEND), "day", "txCount") == {
        date(2023, 3, 15): 1,
        date(2024, 3, 15): 2,
    }
    assert values(sql_lake.quarantined_lines.read(), "reason") == ["mistyped"]
    assert sql_lake.catalog.table(BRONZE_TABLE).count() == 5


def test_micro_batch_cleans_up_scratch_files(spark, lake):
    deliver_records(
        frame("delivery_records", [record(1, transaction())]), lake, DEFAULT_RULES, KEY
    )
    scratch_dir = local_path(new_scratch_folder(spark, "probe")).parent
    before = set(scratch_dir.iterdir())
    wait_for(ingest.start_silver_and_gold(lake, drain=True))
    assert lake.silver.read().count() == 1 and set(scratch_dir.iterdir()) == before


def test_notification_stream_merges_files_and_tolerates_missing_files(
    spark, lake, tmp_path
):
    def drain_stream(*notifications: dict) -> None:
        data_dir = write_tables(tmp_path, file_notifications=list(notifications))
        wait_for(
            ingest.start_notified_refresh(
                stream_input(spark, data_dir, "file_notifications"), lake, drain=True
            )
        )

    records = [
        record(1, transaction()),
        record(2, transaction("t2", occurredAt="2024-03-16")),
    ]
    deliver_records(frame("delivery_records", records), lake, DEFAULT_RULES, KEY)
    first_file, second_file = sorted(read_data_files(lake.bronze.location()))
    drain_stream(make_notification(1))
    drain_stream(
        make_notification(2, first_file, object_key("2020-01-01", "missing.json"))
    )
    assert values(lake.gold.read(SPEND), "day") == [date(2024, 3, 15)]
    with stopping_at(GoldStore, "refresh"):
        drain_stream(make_notification(3, second_file))
    drain_stream()
    assert values(lake.gold.read(SPEND), "day") == [
        date(2024, 3, 15),
        date(2024, 3, 16),
    ]


def test_crash_between_totals_and_state_writes_does_not_double_count(resume):
    resume(
        streams.latest_state_gold_stream,
        transaction_events=[event(1, status="pending")],
    )
    with stopping_at(UpsertTable, "upsert"):
        resume(
            streams.latest_state_gold_stream,
            transaction_events=[event(3, amountCents=None)],
        )
    totals_df = resume(
        streams.latest_state_gold_stream, transaction_events=[event(2, status="booked")]
    )
    assert values(totals_df) == [(date(2024, 3, 15), "PAYMENT", "settled", 1, None)]


def test_late_debit_merges_two_bursts(resume):
    def make_debits(*times: str, start_seq: int) -> list[dict]:
        return [
            event(n, f"t{n}", occurredAt=f"2024-03-15T{time}:00Z")
            for n, time in enumerate(times, start_seq)
        ]

    initial_debits = make_debits(
        "10:00", "10:10", "10:20", "10:50", "11:00", start_seq=0
    )
    assert values(
        resume(streams.spending_bursts_stream, transaction_events=initial_debits),
        "txCount",
    ) == [3]
    merged_df = resume(
        streams.spending_bursts_stream,
        transaction_events=make_debits("10:30", "09:31", start_seq=5),
    )
    assert values(merged_df) == [
        ("account-1", START.replace(hour=9, minute=31), START.replace(hour=11), 7, 8400)
    ]


def test_alarm_requires_two_consecutive_idle_periods_and_late_sample_can_retract_it(
    resume,
):
    def run_and_get_alarm_minutes(cpu_by_minute: dict[int, float]) -> list[int]:
        samples = [
            {
                "sampleSeq": minute,
                "instanceId": "host",
                "sampledAt": START + timedelta(minutes=minute),
                "cpuPercent": cpu,
            }
            for minute, cpu in cpu_by_minute.items()
        ]
        return [
            end.minute
            for end in values(
                resume(streams.idle_alarm_stream, host_metrics=samples), "periodEnd"
            )
        ]

    assert run_and_get_alarm_minutes(
        {1: 2.0, 3: 4.0, 6: 1.0, 11: 3.0, 15: 4.9, 16: 5.1, 21: 1.0, 31: 1.0}
    ) == [10, 15]
    assert run_and_get_alarm_minutes({4: 90.0, 25: 0.0}) == [15, 30, 35]


def test_long_running_stream_stays_active_and_preserves_session_config(
    spark, lake, tmp_path
):
    data_dir = write_tables(tmp_path, delivery_records=[record(1, transaction())])
    original_conf = spark.conf.getAll
    query = ingest.start_bronze_delivery(
        stream_input(spark, data_dir, "delivery_records"), lake, DEFAULT_RULES, KEY
    )
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(0.2)
        assert lake.bronze.read().count() == 1
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_rules_are_validated_before_either_subscriber_starts(spark, lake):
    with pytest.raises(ValueError, match="must keep it"):
        ingest.start_fan_out(None, lake, FieldRules({"$.occurredAt": "drop"}), KEY)
    assert not spark.streams.active
