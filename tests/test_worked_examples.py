"""Boundary-case tests for the analytical queries, using small synthetic datasets and hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tallylake.queries import audits, gold, ledger, privacy
from tests.support import (
    START,
    digest,
    event,
    make_file_lines,
    collect_as_map,
    make_message,
    make_notification,
    object_key,
    payload,
    record,
    values,
    write_tables,
)

DAY = START.date()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on events (given as overrides of the default event) or other tables."""

    def run_query(query, *event_overrides: dict, **tables):
        events = [
            event(seq, f"t{seq}") | overrides
            for seq, overrides in enumerate(event_overrides)
        ]
        return query(spark, write_tables(tmp_path, transaction_events=events, **tables))

    return run_query


def at(**offset) -> str:
    return (START + timedelta(**offset)).strftime("%Y-%m-%dT%H:%M:%SZ")


def transfer(sender: str, receiver: str, cents: int = 100, days: int = 0) -> list[dict]:
    base = {
        "isInternal": True,
        "bankReference": f"{sender}{receiver}{days}",
        "occurredAt": at(days=days),
    }
    return [
        base | {"accountId": sender, "amountCents": -cents},
        base | {"accountId": receiver, "amountCents": cents},
    ]


def test_double_charge_window_is_300_seconds_inclusive(run):
    charges = [{"occurredAt": at(seconds=seconds)} for seconds in (0, 300, 601, 601)]
    result_df = run(
        ledger.double_charges,
        *charges,
        charges[0] | {"transactionId": "t0"},
        charges[1] | {"currency": None},
    )
    assert values(result_df) == [
        ("t1", "t0", "account-1", -1200, 300),
        ("t3", "t2", "account-1", -1200, 0),
    ]


def test_refund_matches_latest_unmatched_debit_regardless_of_age(run):
    transactions = [(-1, 500), (0, -500), (1, -500), (2, 500), (200, 500), (201, 500)]
    result_df = run(
        ledger.refund_matches,
        *(
            {"occurredAt": at(days=days), "amountCents": cents}
            for days, cents in transactions
        ),
    )
    assert values(result_df, "transactionId", "debitTransactionId", "daysLater") == [
        ("t3", "t2", 1),
        ("t4", "t1", 200),
    ]


def test_recurring_payments_require_four_dates_and_75_percent_of_gaps_from_25_to_35_days(
    run,
):
    schedules = {
        "edges": [0, 25, 60, 90],
        "short": [0, 24, 54, 84],
        "long": [0, 36, 66, 96],
        "three": [0, 30, 60, 60],
    }
    schedules["mostly"] = [0, 30, 60, 90, 91]
    payments = [
        {"accountId": account_id, "occurredAt": at(days=day), "amountCents": -100 - day}
        for account_id, days in schedules.items()
        for day in days
    ]
    actual = values(
        run(ledger.recurring_payments, *payments),
        "accountId",
        "direction",
        "paymentDays",
        "typicalCents",
    )
    assert actual == [("edges", "debit", 4, 125), ("mostly", "debit", 5, 160)]


def test_outlier_requires_ten_debits_and_more_than_ten_deviations_above_lower_median(
    run,
):
    # The lower median is 100. The absolute deviations (0, 1, 1, 2, 2, 3, 3, 4, 20, 21) have a lower median (MAD) of 2.
    amounts = [96, 97, 98, 99, 100, 101, 102, 103, 120, 121]
    undersized_group = [
        {"amountCents": -cents, "counterpartyIban": "XX9"}
        for cents in [*amounts[:8], 9000]
    ]
    result_df = run(
        ledger.amount_outliers,
        *({"amountCents": -cents} for cents in amounts),
        *undersized_group,
    )
    assert values(result_df, "debitCents", "medianCents", "deviationCents") == [
        (121, 100, 2)
    ]


def test_unsettled_age_band_changes_after_7_and_30_days(run):
    pending = [
        {"occurredAt": at(days=-days), "amountCents": -days, "status": "pending"}
        for days in (7, 8, 30, 31)
    ]
    previously_settled = [
        {"transactionId": "done"},
        {"transactionId": "done", "status": "pending"},
    ]
    invalid_date_event = {
        "occurredAt": "2024-02-30",
        "amountCents": None,
        "status": "pending",
    }
    actual = values(
        run(ledger.unsettled_aging, *pending, *previously_settled, invalid_date_event),
        "ageBand",
        "txCount",
        "openCents",
    )
    assert actual == [
        ("month", 2, 38),
        ("older", 1, 31),
        ("unknown", 1, 0),
        ("week", 1, 7),
    ]


def test_settlement_lag_respects_utc_offsets_and_excludes_negative_lags(run):
    settlement_times = [
        at(seconds=-1),
        at(seconds=0),
        at(seconds=10),
        at(seconds=20),
        "2024-03-15T14:00:50+02:00",
    ]
    result_df = run(
        ledger.settlement_lag,
        *({"occurredAt": at(), "settledAt": ts} for ts in settlement_times),
    )
    assert values(result_df) == [("TESTDE2A", "PAYMENT", 4, 20.0, 10, 50, 50)]


def test_reverting_to_earlier_status_creates_new_version(run):
    events = (
        {"transactionId": "t", "status": status}
        for status in ("pending", "pending", None, "pending")
    )
    actual = values(
        run(ledger.status_history, *events),
        "versionNo",
        "status",
        "validTo",
        "isCurrent",
    )
    valid_to = [START + timedelta(seconds=seconds) for seconds in (2, 3)]
    assert actual == [
        (1, "pending", valid_to[0], False),
        (2, None, valid_to[1], False),
        (3, "pending", None, True),
    ]


def test_balance_continuity_compares_only_consecutive_bookings(run):
    bookings = [
        {"amountCents": -100, "balanceAfterCents": balance}
        for balance in (1000, 900, 799, None, 5, 6)
    ]
    bookings[-1]["currency"] = "USD"
    assert values(run(ledger.balance_continuity, *bookings)) == [
        ("t2", "account-1", "t1", 800, 799, -1)
    ]


def test_month_end_balances_forward_fill_inactive_months(run):
    balances = {
        "2024-09-30T23:30:00-05:00": 1,
        "2024-11-01T00:00:00Z": 2,
        "2025-01-01T00:00:00Z": 3,
    }
    bookings = (
        {"occurredAt": ts, "balanceAfterCents": cents} for ts, cents in balances.items()
    )
    actual = collect_as_map(
        run(ledger.month_end_balances, *bookings), "monthEnd", "balanceCents"
    )
    assert actual == {
        date(2024, 9, 30): 1,
        date(2024, 10, 31): 1,
        date(2024, 11, 30): 2,
        date(2024, 12, 31): 2,
    }


def test_transfer_match_requires_exactly_two_offsetting_legs_on_different_accounts(run):
    legs = [
        *transfer("a", "b"),
        *transfer("c", "c"),
        transfer("d", "e")[0],
        *transfer("f", "g"),
        transfer("f", "g")[1],
    ]
    assert values(run(ledger.internal_transfer_match, *legs)) == [
        ("ab0", 2, 0, "matched", "a", "b", 100),
        ("cc0", 2, 0, "mismatched", None, None, None),
        ("de0", 1, -100, "one_leg", None, None, None),
        ("fg0", 3, 100, "ambiguous", None, None, None),
    ]


def test_account_groups_are_transitive_and_ignore_account_customer_id_collisions(run):
    edges = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("x", "a"), ("d", "")]
    result_df = run(
        ledger.customer_account_groups,
        *(
            {"accountId": account_id, "customerId": customer_id}
            for account_id, customer_id in edges
        ),
    )
    assert values(result_df) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("x", "x", 1, 1),
    ]


def test_reachability_follows_only_same_day_or_later_transfers(run):
    edges = [("a", "b", 5), ("a", "e", 9), ("b", "c", 5), ("c", "d", 4), ("c", "e", 6)]
    result_df = run(
        ledger.transfer_reach,
        *(leg for src, dst, days in edges for leg in transfer(src, dst, days=days)),
    )
    assert values(result_df) == [
        (account_id, "a", DAY + timedelta(days))
        for account_id, days in [("b", 5), ("c", 5), ("e", 6)]
    ]


def test_pagerank_is_weighted_by_transfer_amount(run):
    # Every account gets the same base score, and receivers also split 0.85 (the damping factor) of the sender's score.
    # Scores sum to 1, so the base score is 1 / 3.85.
    actual = collect_as_map(
        run(ledger.transfer_rank, *transfer("a", "b", 300), *transfer("a", "c", 100)),
        "accountId",
        "score",
    )
    assert actual == pytest.approx(
        {"a": 1 / 3.85, "b": (1 + 0.85 * 0.75) / 3.85, "c": (1 + 0.85 * 0.25) / 3.85}
    )


def test_rolling_totals_span_7_and_30_calendar_days(run):
    amounts = {0: 1, 6: 10, 7: 100, 29: 1000, 30: 10_000}
    result_df = run(
        gold.rolling_net_flow,
        *({"occurredAt": at(days=day), "amountCents": amounts[day]} for day in amounts),
    )
    assert values(result_df, "netCents", "net7Cents", "net30Cents", "runningCents") == [
        (1, 1, 1, 1),
        (10, 11, 11, 11),
        (100, 110, 111, 111),
        (1000, 1000, 1111, 1111),
        (10_000, 11_000, 11_110, 11_111),
    ]


def test_top_spenders_returns_top_ten_with_share_of_total_spend(run):
    debits = [
        {"accountId": str(cents), "amountCents": -cents} for cents in range(1, 12)
    ]
    actual = values(
        run(gold.top_spenders_per_day, *debits, {"accountId": "11", "amountCents": 50})
    )
    assert actual == [
        (DAY, 12 - cents, digest(str(cents)), cents, cents / 66)
        for cents in range(11, 1, -1)
    ]


def test_retention_counts_customer_returning_after_inactive_month(run):
    activity = [
        ("x", "2023-12-31"),
        ("y", "2023-12-01"),
        ("x", "2024-01-01"),
        ("x", "2024-01-02"),
        ("y", "2024-03-31"),
    ]
    result_df = run(
        gold.customer_retention,
        *(
            {"customerId": customer_id, "occurredAt": day}
            for customer_id, day in activity
        ),
    )
    assert values(result_df) == [
        ("2023-12", 0, 2, 2, 1.0),
        ("2023-12", 1, 1, 2, 0.5),
        ("2023-12", 3, 1, 2, 0.5),
    ]


def test_rollup_distinguishes_null_type_from_subtotal(run):
    result_df = run(
        gold.monthly_volume_rollup,
        {"amountCents": 5},
        {"amountCents": -2, "transactionType": None},
    )
    assert values(result_df.drop("currency")) == [
        ("month", "2024-03", None, 2, 1, 5, 2),
        ("month_type", "2024-03", "PAYMENT", 1, 1, 5, 0),
        ("month_type", "2024-03", None, 1, 1, 0, 2),
        ("total", None, None, 2, 1, 5, 2),
        ("type", None, "PAYMENT", 1, 1, 5, 0),
        ("type", None, None, 1, 1, 0, 2),
    ]


def test_idle_episode_ends_at_five_percent_mean_cpu_or_period_without_samples(run):
    samples = [
        (0, 4.9),
        (599, 0.0),
        (600, 0.0),
        (601, 10.0),
        (900, 1.0),
        (1200, None),
        (1500, 1.0),
        (1800, 1.0),
    ]
    metrics = [
        {
            "sampleSeq": seconds,
            "instanceId": "host",
            "sampledAt": START + timedelta(seconds=seconds),
            "cpuPercent": cpu,
        }
        for seconds, cpu in [*samples, (2100, 1.0)]
    ]
    episodes = [([0, 10, 10], 2), ([25, 35, 40], 3)]
    expected = [
        ("host", *(START + timedelta(minutes=offset) for offset in offsets), count)
        for offsets, count in episodes
    ]
    assert values(run(audits.idle_episodes, host_metrics=metrics)) == expected


def test_transaction_is_late_when_arrival_lag_is_at_least_two_days(run):
    result_df = run(
        audits.arrival_lateness,
        *({"occurredAt": at(days=-lag)} for lag in (-1, 1, 2, 2)),
    )
    assert values(result_df) == [("2024-03", "TESTDE2A", 4, 2, 3, 1, 2, 2, 2)]


def test_daily_totals_are_restated_by_transactions_arriving_after_next_day(run):
    cutoff = datetime(2024, 3, 17, tzinfo=UTC)
    on_time = {"receivedAt": cutoff - timedelta.resolution}
    late_duplicate = {"receivedAt": cutoff + timedelta(9)}
    result_df = run(
        audits.gold_restatements,
        on_time,
        {"receivedAt": cutoff},
        late_duplicate | {"transactionId": "t0"},
    )
    assert values(result_df) == [("PAYMENT", DAY, 1, -1200, 2, -2400, cutoff)]


def test_duplicates_are_classified_as_versions_resends_or_redeliveries(run):
    result_df = run(
        audits.duplicate_profile,
        {},
        event(0, "t0"),
        event(2, "t0"),
        event(3, "t0", status=None),
        {},
    )
    assert values(result_df) == [
        ("t0", 4, 2, 1, 1, START, START + timedelta(seconds=3))
    ]


def test_drift_reports_changed_fields_and_ids_missing_from_silver(run):
    updates = [
        event(8, "t0", amountCents=None, status="booked"),
        event(9, "t1", description="other"),
    ]
    assert values(
        run(audits.raw_silver_drift, {}, {}, {"occurredAt": ""}, *updates)
    ) == [
        ("t0", True, "amountCents,status", "booked", "settled", None, -1200),
        ("t2", False, None, "settled", None, -1200, None),
    ]


def test_reconciliation_assigns_first_matching_outcome_to_each_row(run):
    events = [
        event(1, occurredAt=None),
        event(2, occurredAt="2024-02-30"),
        event(3),
        event(4),
        *[event(5, "")] * 3,
    ]
    actual = collect_as_map(
        run(audits.layer_reconciliation, *events), "fate", "rowCount"
    )
    assert actual == {
        "no_date": 1,
        "bad_date": 1,
        "silver": 1,
        "later_copy": 1,
        "no_id": 1,
        "redelivered": 2,
    }


def test_schema_conformance_distinguishes_null_empty_and_invalid_values(run):
    result_df = run(
        audits.schema_conformance,
        *({"status": status} for status in ("settled", "SETTLED", "", None)),
    )
    assert values(result_df.filter("fieldName = 'status'")) == [("status", 4, 1, 1, 1)]


def test_notification_gaps_deduplicate_redelivered_notifications(run):
    valid_key, unnotified_key, duplicate_key, missing_key = (
        object_key("2024-03-15", name) for name in ("a b", "lost", "twice", "missing")
    )
    lines = [
        line
        for key in (valid_key, unnotified_key, duplicate_key, "errors/e")
        for line in make_file_lines(key, "{}", "")
    ]
    notifications = [
        *[make_notification(1, valid_key.replace(" ", "+"), duplicate_key)] * 2,
        make_notification(2, duplicate_key, missing_key),
    ]
    assert values(
        run(
            audits.notification_gaps,
            bronze_lines=lines,
            file_notifications=notifications,
        )
    ) == [
        (unnotified_key, 0, 2, "never_notified"),
        (missing_key, 1, 0, "missing_file"),
        (duplicate_key, 2, 2, "notified_again"),
    ]


def test_fan_out_requires_exactly_once_delivery_to_each_subscriber(run):
    messages = [make_message(seq) for seq in (1, 1, 2, 4)]
    records = [record(1), record(3), record(4), record(4, recordId="again")]
    assert values(
        run(audits.fan_out_gaps, queue_messages=messages, delivery_records=records)
    ) == [
        ("m2", 1, 0, "missing_in_delivery"),
        ("m3", 0, 1, "missing_in_queue"),
        ("m4", 1, 2, "duplicated"),
    ]


def test_inconsistent_pseudonyms_are_reported_only_for_ibans_with_multiple_formats(run):
    ibans = ("XX1", "XX1", "xx 1", "XX2", " ", "")
    result_df = run(
        privacy.pseudonym_splits, *({"counterpartyIban": iban} for iban in ibans)
    )
    assert values(result_df) == sorted(
        [(digest("XX1"), digest("XX1"), 2, 2), (digest("xx 1"), digest("XX1"), 1, 2)]
    )


def test_reidentification_risk_flags_groups_with_fewer_than_five_accounts(run):
    event_overrides = [{}, {}, {}, {"amountCents": 1}, {"counterpartyBic": None}]
    result_df = run(
        privacy.reidentification_risk,
        *(
            overrides | {"accountId": account_id}
            for account_id, overrides in zip("abcde", event_overrides)
        ),
    )
    assert values(result_df) == [
        ("amount", 3, 5, 2, 5),
        ("bank", 1, 5, 0, 0),
        ("route", 2, 5, 1, 5),
    ]


def test_field_coverage_rules_are_case_sensitive(run):
    bodies = [
        {"customerId": "x", "CustomerID": "x"},
        {"customerId": None, "status": 1},
        {"status": 1.5},
        "[]",
    ]
    result_df = run(
        privacy.field_coverage_audit,
        webhook_payloads=[payload(*item) for item in enumerate(bodies)],
    )
    assert values(result_df, "fieldName", "jsonType", "coverage", "payloads") == [
        ("CustomerID", "string", "unknown", 1),
        ("customerId", "null", "hash", 1),
        ("customerId", "string", "hash", 1),
        ("status", "number", "declared", 2),
    ]


def test_leak_scan_requires_pseudonyms_of_exactly_64_lowercase_hex_digits(run):
    valid_record = {
        "accountId": "a" * 64,
        "description": None,
        "note": "a @ b",
        "nested": {"mail": "a@b.example"},
    }
    pii_record = {
        "accountId": "a" * 63,
        "customerId": "A" * 64,
        "description": "",
        "note": "a@b.example",
    }
    lines = make_file_lines("events/a", valid_record, pii_record) + make_file_lines(
        "errors/a", pii_record
    )
    result_df = run(privacy.bronze_leak_scan, bronze_lines=lines)
    assert values(result_df, "lineNo", "fieldName", "finding") == [
        (2, "accountId", "not_hashed"),
        (2, "customerId", "not_hashed"),
        (2, "description", "not_dropped"),
        (2, "note", "email"),
    ]
