"""Test that the lake matches a reference model when maintenance jobs run in random order. All data is synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from tallylake import DEFAULT_RULES, HashKey, Lake
from tallylake.operators.bronze import ExtraField
from tallylake.plans.end_to_end import ingest_payloads
from tallylake.plans.erasure import erase_customers
from tallylake.plans.key_rotation import read_plaintext_identifiers, rotate_key
from tallylake.plans.leak_repair import repair_leaks
from tallylake.plans.schema_evolution import add_silver_columns
from tallylake.sources.catalog import BRONZE_TABLE, SILVER_TABLE
from tallylake.streaming.ingest import start_silver_and_gold
from tallylake.streaming.runner import wait_for
from tests.support import (
    SECRET,
    START,
    digest,
    frame,
    collect_as_map,
    payload,
    transaction,
    values,
)


class LakeHistoryHarness:
    """Run each job on the lake and mirror its effect in an in-memory model of the ingested transactions."""

    def __init__(self, lake: Lake, rng: random.Random):
        self.lake, self.chance = lake, rng
        self.secret = SECRET
        self.requests = 0
        self.copies = {}
        self.has_channel = False

    def ingest(self):
        batch = {
            request_id: transaction(
                f"t{self.chance.randrange(30)}",
                accountId=self.chance.choice("ab"),
                customerId=self.chance.choice("uvwxyz"),
                occurredAt=f"2024-03-1{self.chance.randrange(3)}",
                channel=f"channel {request_id}",
                eventId=f"event {request_id}",
            )
            for request_id in range(self.requests, self.requests + 12)
        }
        payloads_df = frame(
            "webhook_payloads", [payload(*item) for item in batch.items()]
        )
        ingest_payloads(payloads_df, self.lake, DEFAULT_RULES, HashKey(self.secret))
        self.requests, self.copies = self.requests + len(batch), self.copies | batch

    def erase(self):
        customer_id = self.chance.choice("uvwxyz")
        requests_df = frame(
            "erasure_requests",
            [{"erasureId": 1, "customerId": customer_id, "requestedAt": START}],
        )
        erase_customers(requests_df, self.lake, HashKey(self.secret))
        erased_ids = {
            tx["transactionId"]
            for tx in self.copies.values()
            if tx["customerId"] == customer_id
        }
        self.copies = {
            request_id: tx
            for request_id, tx in self.copies.items()
            if tx["transactionId"] not in erased_ids
        }

    def rotate(self):
        rotate_key(
            self.lake,
            read_plaintext_identifiers(self.lake),
            HashKey(self.secret),
            HashKey(self.secret + "+"),
        )
        self.secret += "+"

    def add_column(self):
        add_silver_columns(
            self.lake,
            self.lake.bronze.read_numbered(),
            [ExtraField("channel", "channel", "string")],
        )
        self.has_channel = True

    def compact(self):
        self.lake.bronze.compact()
        self.lake.silver.compact()
        self.lake.sync_catalog()

    def repair(self):
        repair_leaks(self.lake, DEFAULT_RULES, HashKey(self.secret))

    def follow_bronze(self):
        wait_for(start_silver_and_gold(self.lake, drain=True))

    def check(self):
        earliest_by_id = {
            tx["transactionId"]: tx for tx in reversed(self.copies.values())
        }
        latest_seq_by_id = {
            tx["transactionId"]: request_id for request_id, tx in self.copies.items()
        }
        expected_counts = Counter(
            (digest(tx["accountId"], self.secret), date.fromisoformat(tx["occurredAt"]))
            for tx in earliest_by_id.values()
        )
        read_table = self.lake.catalog.table
        column = "channel" if self.has_channel else "eventId"
        assert (
            collect_as_map(self.lake.raw.read(), "transactionId", "queueSeq")
            == latest_seq_by_id
        )
        expected_accounts = sorted(
            digest(tx["accountId"], self.secret) for tx in self.copies.values()
        )
        assert values(read_table(BRONZE_TABLE), "accountId") == expected_accounts
        assert collect_as_map(read_table(SILVER_TABLE), "transactionId", column) == {
            tx_id: earliest_by_id[tx_id][column] for tx_id in earliest_by_id
        }
        actual_counts = values(
            read_table("gold_daily_spend_by_account"), "accountId", "day", "txCount"
        )
        assert actual_counts == sorted(
            (*key, count) for key, count in expected_counts.items()
        )


@pytest.mark.parametrize(("seed", "large"), [(1, False), (4, True)])
def test_lake_matches_reference_model_after_each_job(request, sql_lake, seed, large):
    if large:
        request.getfixturevalue("large_plans")
    harness = LakeHistoryHarness(sql_lake, random.Random(seed))
    jobs = [
        "ingest",
        "erase",
        "rotate",
        "add_column",
        "compact",
        "repair",
        "follow_bronze",
    ]
    for job in ["ingest", *harness.chance.sample(jobs, len(jobs)), "ingest"]:
        getattr(harness, job)()
        harness.check()
