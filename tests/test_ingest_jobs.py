"""Test publishing, the raw store, bronze delivery and the end-to-end pipeline. Malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallylake import DEFAULT_RULES, FieldRules
from tallylake.operators.gold import NET_FLOW, SPEND, VOLUME
from tallylake.plans.delivery import deliver_records, replay_errors
from tallylake.plans.end_to_end import ingest_payloads
from tallylake.plans.publish import publish_payloads
from tallylake.plans.raw_store import load_raw_store, redrive_dead_letters
from tallylake.sources.bronze import Bronze
from tallylake.sources.gold import GoldStore
from tallylake.sources.silver import Silver
from tallylake.sources.table import Table, UpsertTable
from tests.support import (
    ABSENT,
    KEY,
    as_json,
    read_data_files,
    collect_dicts,
    digest,
    encoded,
    frame,
    collect_as_map,
    make_message,
    payload,
    record,
    stopping_at,
    transaction,
    values,
)


def test_publish_stores_rejected_payloads_and_is_idempotent(lake):
    payloads = [
        payload(1, transaction()),
        payload(2, transaction()),
        payload(3, transaction("")),
        payload(4, "{"),
    ]
    for _ in range(2):
        publish_payloads(frame("webhook_payloads", payloads), lake, "feed")
    assert values(lake.messages.read(), "requestId", "Message") == [
        (1, payloads[0]["body"]),
        (2, payloads[1]["body"]),
    ]
    assert values(lake.rejected_payloads.read(), "reason", "body") == [
        ("missing_id", payloads[2]["body"]),
        ("not_json", "{"),
    ]


@pytest.mark.parametrize("topic", [None, "", " "])
def test_publish_validates_topic_before_reading_data(lake, topic):
    with pytest.raises(ValueError, match="topic"):
        publish_payloads(None, lake, topic)


def test_raw_store_keeps_full_latest_record_across_out_of_order_batches(lake):
    latest = transaction(status="settled", description=ABSENT, tags=[1, 2])
    for batch in (
        [make_message(5, transaction(status="pending"))],
        [make_message(9, latest)] * 2,
        [make_message(7, transaction())],
    ):
        load_raw_store(frame("queue_messages", batch), lake)
    assert values(lake.raw.read()) == [("t1", 9, as_json(latest))]


def test_invalid_messages_are_dead_lettered_once_without_blocking_valid_ones(lake):
    valid_message = make_message(4, transaction(occurredAt=ABSENT, amountCents="12"))
    messages = [
        make_message(1, body="plain text"),
        make_message(2, "[]"),
        make_message(3, transaction(7)),
        valid_message,
    ]
    load_raw_store(frame("queue_messages", messages), lake)
    load_raw_store(frame("queue_messages", messages * 2), lake)
    assert values(lake.raw.read(), "queueSeq") == [4]
    assert values(lake.dead_letters.read(), "seq", "reason", "body") == [
        (1, "bad_envelope", "plain text"),
        (2, "bad_message", messages[1]["body"]),
        (3, "bad_id", messages[2]["body"]),
    ]


def test_redrive_upserts_transactions_with_invalid_envelopes_unless_superseded(lake):
    messages = [
        make_message(1, body=as_json(transaction("bare"))),
        make_message(2, body=as_json({"Message": transaction("nested")})),
        make_message(3, body=as_json(transaction("overtaken"))),
        make_message(4, transaction("overtaken")),
        make_message(5, body=as_json(transaction(""))),
    ]
    load_raw_store(frame("queue_messages", messages), lake)
    assert values(redrive_dead_letters(lake)) == [
        (1, "bare", "no_envelope", True),
        (2, "nested", "nested_message", True),
        (3, "overtaken", "no_envelope", False),
    ]
    assert collect_as_map(lake.raw.read(), "transactionId", "queueSeq") == {
        "bare": 1,
        "nested": 2,
        "overtaken": 4,
    }
    assert all(
        json.loads(item) == transaction(tx_id)
        for tx_id, item in values(lake.raw.read(), "transactionId", "item")
    )
    assert redrive_dead_letters(lake).isEmpty()
    assert values(lake.dead_letters.read(), "seq") == [5]


def test_delivery_writes_pseudonymized_json_line_to_event_date_partition(lake):
    overrides = {
        "occurredAt": "2023-12-31T23:30:00-05:00",
        "settledAt": None,
        "tags": [1, {"a": None}],
    }
    records_df = frame(
        "delivery_records", [record(1, transaction(customerId=None, **overrides))]
    )
    deliver_records(records_df, lake, DEFAULT_RULES, KEY)
    [(path, content)] = read_data_files(lake.bronze.location()).items()
    dropped = dict.fromkeys(
        ["customerId", "description", "counterpartyName", "bankReference"], ABSENT
    )
    hashed = {
        "accountId": digest("account-1"),
        "counterpartyIban": digest("XX00111122223333"),
    }
    assert path.startswith("events/year=2023/month=12/day=31/")
    assert json.loads(content) == transaction(**overrides, **dropped, **hashed)
    assert content.endswith(b"}\n")


def test_delivery_writes_each_record_exactly_once_to_bronze_or_errors(lake):
    invalid_records = {
        "bad_base64": record(1, data="%%%"),
        "bad_envelope": record(2, data=encoded("plain text")),
        "bad_message": record(3, "{"),
        "missing_date": record(4, transaction(occurredAt=None)),
        "bad_date": record(5, transaction(occurredAt="2024-02-30T00:00:00Z")),
        "missing_eventId": record(6, transaction(eventId=ABSENT)),
    }
    records_df = frame(
        "delivery_records",
        [*invalid_records.values(), record(7, transaction()), record(8, transaction())],
    )
    for _ in range(2):
        deliver_records(
            records_df, lake, FieldRules({"$.eventId": "partition-key"}), KEY
        )
    error_rows = collect_dicts(lake.errors.read().orderBy("recordId"))
    assert error_rows == [
        input_row | {"reason": reason} for reason, input_row in invalid_records.items()
    ]
    assert lake.bronze.read().count() == 2


@pytest.mark.parametrize(
    ("actions", "key", "complaint"),
    [
        ({}, None, "key is required"),
        ({"$.occurredAt": "hash"}, KEY, "must keep it"),
        ({"$.transactionId": "drop"}, KEY, "must not drop it"),
        ({"$.amountCents": "hash"}, KEY, "cannot hold pseudonyms"),
    ],
)
def test_invalid_config_is_rejected_before_reading_data(lake, actions, key, complaint):
    with pytest.raises(ValueError, match=complaint):
        ingest_payloads(None, lake, FieldRules(actions), key)


def test_replay_falls_back_to_settlement_date_and_recovers_from_interruption(lake):
    unrecoverable = record(4, transaction("t3", occurredAt="", settledAt="soon"))
    records = [
        record(1, transaction()),
        record(2, transaction(occurredAt="")),
        unrecoverable,
    ]
    records.append(record(3, transaction("t2", occurredAt=ABSENT)))
    deliver_records(frame("delivery_records", records), lake, DEFAULT_RULES, KEY)
    with stopping_at(Table, "rewrite"):
        replay_errors(lake, DEFAULT_RULES, KEY)
    assert values(replay_errors(lake, DEFAULT_RULES, KEY), "recordId") == ["r2", "r3"]
    assert replay_errors(lake, DEFAULT_RULES, KEY).isEmpty()
    assert values(lake.bronze.read(), "day") == ["15", "16", "16"]
    assert lake.bronze.read().filter(col("line").contains("account-1")).isEmpty()
    assert collect_dicts(lake.errors.read()) == [unrecoverable | {"reason": "bad_date"}]


PAYLOADS = [
    payload(1, transaction(status="pending", occurredAt="2024-03-16T00:00:00Z")),
    payload(2, transaction(amountCents=-1300)),
    payload(3, transaction("t2", occurredAt="2024-03-16T00:00:00Z", amountCents=3000)),
    payload(4, "plain text"),
    payload(5, transaction("t3", occurredAt=None)),
    payload(6, transaction(7, amountCents="12")),
]


@pytest.mark.parametrize(
    "step",
    [
        (UpsertTable, "upsert"),
        (Bronze, "append"),
        (Silver, "merge"),
        (GoldStore, "refresh"),
    ],
)
def test_pipeline_recovers_to_same_state_after_interruption_at_any_step(lake, step):
    payloads_df = frame("webhook_payloads", PAYLOADS)
    with stopping_at(*step):
        ingest_payloads(payloads_df, lake, DEFAULT_RULES, KEY)
    ingest_payloads(payloads_df, lake, DEFAULT_RULES, KEY)
    account = digest("account-1")
    day = date(2024, 3, 16)
    assert collect_as_map(lake.raw.read(), "transactionId", "queueSeq") == {
        "t1": 2,
        "t2": 3,
        "t3": 5,
    }
    assert lake.bronze.read().count() == 4
    assert collect_as_map(lake.silver.read(), "transactionId", "status") == {
        "t1": "pending",
        "t2": "settled",
    }
    assert values(lake.gold.read(SPEND)) == [(account, day, 1800, 2)]
    assert values(lake.gold.read(VOLUME)) == [("PAYMENT", day, 2, 1800)]
    assert values(lake.gold.read(NET_FLOW)) == [(account, day, 3000, 1200, 1800)]
    assert values(lake.refusals(), "stage", "reason") == [
        ("bronze", "missing_date"),
        ("publish", "not_json"),
        ("raw", "bad_id"),
        ("silver", "mistyped"),
    ]


def test_pipeline_is_idempotent_and_ingests_new_input_incrementally(lake):
    ingest_payloads(frame("webhook_payloads", PAYLOADS), lake, DEFAULT_RULES, KEY)
    files_before = read_data_files(lake.root)
    ingest_payloads(frame("webhook_payloads", PAYLOADS[::-1]), lake, DEFAULT_RULES, KEY)
    assert read_data_files(lake.root) == files_before
    new_payloads = [
        payload(7, transaction(amountCents=1)),
        payload(8, transaction("t4", occurredAt="2023-03-16")),
    ]
    ingest_payloads(frame("webhook_payloads", new_payloads), lake, DEFAULT_RULES, KEY)
    assert collect_as_map(lake.gold.read(SPEND), "day", "totalCents") == {
        date(2023, 3, 16): -1200,
        date(2024, 3, 16): 1800,
    }
