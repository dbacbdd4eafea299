"""Tests for erasure, key rotation and PII leak repair. All customers, keys, leaks and malformed inputs are synthetic."""

import json
from datetime import date
from io import BytesIO

import pyarrow.parquet as pq
import pytest

from tallylake import DEFAULT_RULES, HashKey, Lake
from tallylake.analytics.privacy import find_pii_leaks
from tallylake.operators.bronze import filter_partitioned_lines
from tallylake.operators.gold import SPEND
from tallylake.plans.dashboard import run_reports
from tallylake.plans.delivery import deliver_records
from tallylake.plans.end_to_end import ingest_payloads
from tallylake.plans.erasure import erase_customers, get_erasure_log
from tallylake.plans.event_import import import_events
from tallylake.plans.key_rotation import (
    IncompleteRotationError,
    read_plaintext_identifiers,
    rotate_key,
)
from tallylake.plans.leak_repair import repair_leaks
from tallylake.plans.raw_store import load_raw_store
from tallylake.schemas import IDENTIFIER_FIELDS
from tallylake.sources import filesystem
from tallylake.sources.catalog import BRONZE_TABLE, SILVER_TABLE
from tallylake.sources.gold import GoldStore
from tallylake.sources.inputs import stream_input
from tallylake.sources.silver import Silver
from tallylake.sources.table import UpsertTable
from tallylake.streaming.bursts import spending_bursts, start_spending_bursts
from tallylake.streaming.first_write import start_first_writes
from tallylake.streaming.latest_state import (
    latest_state_volume,
    start_latest_state_volume,
)
from tallylake.streaming.runner import wait_for
from tests.support import (
    KEY,
    START,
    as_json,
    read_data_files,
    digest,
    encoded,
    envelope,
    event,
    make_file_lines,
    frame,
    local_path,
    collect_as_map,
    make_message,
    object_key,
    payload,
    record,
    read_silver_files,
    stopping_at,
    transaction,
    values,
    write_tables,
)

NEXT_SECRET = "next-test-key"
NEXT_KEY = HashKey(NEXT_SECRET)


@pytest.fixture
def requests(spark):
    customers = ["leaver", "leaver", "unknown", "", None]
    rows = [
        {"erasureId": n, "customerId": customer, "requestedAt": START}
        for n, customer in enumerate(customers)
    ]
    return frame("erasure_requests", rows)


def ingest(lake, *bodies, first_request=0, key=KEY) -> None:
    payloads = [payload(n, body) for n, body in enumerate(bodies, first_request)]
    ingest_payloads(frame("webhook_payloads", payloads), lake, DEFAULT_RULES, key)


def test_erasure_deletes_only_requested_customers_transactions_from_all_layers(
    spark, lake, requests
):
    ingest(
        lake,
        transaction("kept", customerId=""),
        transaction("gone", customerId=None, accountId="own"),
    )
    ingest(
        lake,
        transaction("kept"),
        transaction("gone", customerId="leaver", occurredAt=None),
        transaction("", customerId="leaver"),
        transaction("", customerId="stayer"),
        transaction(7, customerId="leaver", amountCents="12"),
        first_request=2,
    )
    result = erase_customers(requests, lake, KEY)
    expected = {"messages": 3, "raw": 2, "bronze": 2, "silver": 1}
    expected |= dict.fromkeys(
        ["rejected_payloads", "dead_letters", "errors", "quarantined_lines"], 1
    )
    assert (
        result.deleted_rows
        == collect_as_map(get_erasure_log(lake).read(), "layer", "deletedRows")
        == expected
    )
    assert values(lake.raw.read(), "transactionId", "queueSeq") == [("kept", 2)]
    assert values(lake.silver.read(), "transactionId") == ["kept"]
    assert values(lake.gold.read(SPEND)) == [
        (digest("account-1"), date(2024, 3, 15), -1200, 1)
    ]
    assert values(lake.refusals(), "stage", "position") == [("publish", "5")]
    all_gold_files_df = spark.read.option("recursiveFileLookup", True).parquet(
        lake.gold.path
    )
    assert digest("own") not in values(all_gold_files_df, "accountId")
    assert result.to_expire == lake.superseded() == []
    assert set(erase_customers(requests, lake, KEY).deleted_rows.values()) == {0}


def test_erasure_matches_customer_in_malformed_payloads_and_envelopes(lake, requests):
    def make_malformed_bodies(customer: str) -> list[str]:
        txn = transaction(None, customerId=customer)
        return [
            envelope(txn)[:-50],
            envelope(as_json(txn)[:-1]),
            as_json(txn),
            as_json({"Message": txn}),
        ]

    bodies = make_malformed_bodies("leaver") + make_malformed_bodies("leaver2")
    load_raw_store(
        frame(
            "queue_messages",
            [make_message(n, body=body) for n, body in enumerate(bodies)],
        ),
        lake,
    )
    records = [record(n, data=encoded(body)) for n, body in enumerate(bodies)]
    deliver_records(frame("delivery_records", records), lake, DEFAULT_RULES, KEY)
    erase_customers(requests, lake, KEY)
    assert values(lake.dead_letters.read(), "seq") == [4, 5, 6, 7]
    assert values(lake.errors.read(), "recordId") == ["r4", "r5", "r6", "r7"]


@pytest.mark.parametrize("step", [(Silver, "rewrite"), (GoldStore, "refresh")])
def test_interrupted_erasure_completes_after_identifying_record_is_deleted(
    lake, requests, step
):
    events = [
        event(1, customerId=None),
        event(2, customerId="leaver"),
        event(3, "t2", occurredAt="2024-01-01"),
    ]
    import_events(frame("transaction_events", events), lake, DEFAULT_RULES, KEY)
    with stopping_at(*step):
        erase_customers(requests, lake, KEY)
    erase_customers(requests, lake, KEY)
    assert values(lake.silver.read(), "transactionId") == ["t2"]
    assert values(lake.gold.read(SPEND), "day") == [date(2024, 1, 1)]


def test_erasure_reports_but_does_not_delete_directories_from_earlier_runs(
    lake, requests, monkeypatch
):
    import_events(
        frame("transaction_events", [event(1, customerId="leaver")]),
        lake,
        DEFAULT_RULES,
        KEY,
    )
    [old_silver_dir] = (
        f"{lake.silver.path}/{path.rpartition('/')[0]}"
        for path in read_silver_files(lake)
    )
    monkeypatch.setattr(filesystem, "_own_folders", set())
    result = erase_customers(requests, lake, KEY)
    assert old_silver_dir in result.to_expire
    assert all(local_path(directory).exists() for directory in result.to_expire)
    assert all(
        df.isEmpty()
        for df in (lake.bronze.read(), lake.silver.read(), lake.gold.read(SPEND))
    )


def test_erasure_does_not_rewrite_unaffected_layers_or_partitions(sql_lake, requests):
    bodies = [
        transaction(customerId="leaver"),
        transaction("t2"),
        transaction("t3", occurredAt="2024-01-01"),
        "[]",
    ]
    ingest(sql_lake, *bodies)
    before = read_data_files(sql_lake.root)
    unaffected = {
        path: data
        for path, data in before.items()
        if "/month=01/" in path or "rejected_payloads" in path
    }
    erase_customers(requests, sql_lake, KEY)
    assert (
        len(unaffected) >= 3
        and unaffected.items() <= read_data_files(sql_lake.root).items()
    )
    for table in (BRONZE_TABLE, SILVER_TABLE):
        assert values(sql_lake.catalog.table(table), "transactionId") == ["t2", "t3"]


def test_erasure_removes_customer_and_account_from_all_data_files(
    spark, sql_lake, requests, tmp_path
):
    events = [
        event(1, customerId="leaver", accountId="lonely"),
        event(2, accountId="lonely"),
        event(3, "t2"),
    ]
    import_events(frame("transaction_events", events), sql_lake, DEFAULT_RULES, KEY)
    stream = stream_input(
        spark, write_tables(tmp_path, transaction_events=events), "transaction_events"
    )
    wait_for(
        start_first_writes(stream, sql_lake, KEY, drain=True),
        start_latest_state_volume(stream, sql_lake, True),
    )
    wait_for(start_spending_bursts(stream, sql_lake, drain=True))
    run_reports(sql_lake)
    erase_customers(requests, sql_lake, KEY)
    files = read_data_files(sql_lake.root).items()
    contents = str(
        [
            pq.read_table(BytesIO(data)).to_pylist() if ".parquet" in path else data
            for path, data in files
        ]
    )
    assert digest("account-1") in contents
    assert not any(
        text in contents
        for identifier in ("leaver", "lonely")
        for text in (identifier, digest(identifier))
    )
    assert values(latest_state_volume(sql_lake), "txCount") == [1]
    assert values(run_reports(sql_lake)[SPEND.name], "txCount") == [1]


def test_erasing_debit_splits_burst_and_interrupted_batch_is_counted_once(
    spark, lake, requests, tmp_path
):
    def make_debit(seq: int, time: str, **overrides) -> dict:
        return event(seq, f"t{seq}", occurredAt=f"2024-03-15T{time}:00Z", **overrides)

    def drain_stream(**tables) -> None:
        stream = stream_input(
            spark, write_tables(tmp_path / "input", **tables), "transaction_events"
        )
        wait_for(start_spending_bursts(stream, lake, drain=True))

    events = [
        make_debit(1, "10:00"),
        make_debit(2, "10:20", customerId="leaver"),
        make_debit(3, "10:40"),
    ]
    import_events(frame("transaction_events", events), lake, DEFAULT_RULES, KEY)
    drain_stream(transaction_events=events)
    with stopping_at(UpsertTable, "upsert"):
        drain_stream(transaction_events=[make_debit(4, "10:50")])
    erase_customers(requests, lake, KEY)
    drain_stream()
    bursts = values(
        spending_bursts(lake, min_debits=1),
        "burstStart",
        "burstEnd",
        "txCount",
        "debitCents",
    )
    assert [(start.minute, end.minute, *sums) for start, end, *sums in bursts] == [
        (0, 0, 1, 1200),
        (40, 50, 2, 2400),
    ]


def test_rotation_handles_imported_duplicate_with_changed_identifier(lake):
    import_events(
        frame("transaction_events", [event(1), event(2, counterpartyIban="XX2")]),
        lake,
        DEFAULT_RULES,
        KEY,
    )
    rotate_key(lake, read_plaintext_identifiers(lake), KEY, NEXT_KEY)
    assert values(lake.silver.read(), "counterpartyIban") == [
        digest(transaction()["counterpartyIban"], NEXT_SECRET)
    ]


def test_bronze_line_contains_only_source_fields(lake):
    body = {
        "transactionId": "t1",
        "occurredAt": "2024-03-15",
        "arrivalSeq": "the sender's own",
    }
    ingest(lake, body)
    assert list(map(json.loads, values(lake.bronze.read(), "line"))) == [body]


def test_rotation_changes_only_pseudonyms_and_is_idempotent(spark, lake, tmp_path):
    bodies = [
        transaction(),
        transaction(accountId="later"),
        transaction("t2", accountId="", customerId=None),
    ]
    ingest(lake, *bodies)
    non_identifier_values = values(lake.silver.read().drop(*IDENTIFIER_FIELDS))
    for _ in range(2):
        rotate_key(lake, read_plaintext_identifiers(lake), KEY, NEXT_KEY)
    account, customer, iban = (
        digest(transaction()[name], NEXT_SECRET) for name in IDENTIFIER_FIELDS
    )
    assert values(lake.silver.read(), "transactionId", *IDENTIFIER_FIELDS) == [
        ("t1", account, customer, iban),
        ("t2", digest("", NEXT_SECRET), None, iban),
    ]
    assert values(lake.silver.read().drop(*IDENTIFIER_FIELDS)) == non_identifier_values
    assert values(lake.gold.read(SPEND), "accountId") == values(
        lake.silver.read(), "accountId"
    )
    fresh_lake = Lake(spark, tmp_path / "fresh")
    ingest(fresh_lake, *bodies, key=NEXT_KEY)
    assert values(lake.bronze.read()) == values(fresh_lake.bronze.read())


def test_rotation_publishes_nothing_when_a_pseudonym_is_unmapped(lake):
    events = [event(1), event(2, "t2", customerId="forgotten")]
    import_events(frame("transaction_events", events), lake, DEFAULT_RULES, KEY)
    before = values(lake.silver.read())
    with pytest.raises(IncompleteRotationError, match="1 pseudonyms"):
        rotate_key(lake, frame("transaction_events", events[:1]), KEY, NEXT_KEY)
    assert values(lake.silver.read()) == before


def test_nested_duplicate_json_key_does_not_hide_leaks_or_drop_amounts(lake):
    body = as_json(transaction())[:-1] + ', "m": {"k": 1, "k": 2}}'
    ingest(lake, body)
    assert values(lake.gold.read(SPEND), "totalCents") == [-1200]
    lake.bronze.append(
        filter_partitioned_lines(
            frame("bronze_lines", make_file_lines(object_key("2024-03-15"), body))
        )
    )
    leaks_df = find_pii_leaks(lake.bronze.read_numbered(), DEFAULT_RULES)
    assert {"accountId", "description"} < set(values(leaks_df, "fieldName"))
    repair_leaks(lake, DEFAULT_RULES, KEY)
    assert not any(
        "account-1" in line or "bread" in line
        for line in values(lake.bronze.read(), "line")
    )
