"""Test sketches against exact results and models against held-out data. Names and misspellings are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from tallylake.analytics import sketches
from tallylake.analytics.counterparties import resolve_counterparties
from tallylake.analytics.segments import SHARE_COLUMN_TYPES
from tallylake.operators.dedup import last_copies
from tallylake.queries import estimates
from tallylake.queries.index import QUERIES
from tallylake.queries.shared import read_events
from tallylake.queries.shared_sql import TRANSACTIONS_CTE, hmac
from tests.support import (
    KEY,
    collect_dicts,
    digest,
    event,
    frame,
    read_input_rows,
    collect_as_map,
    run_sql,
    values,
    write_tables,
)

ESTIMATE_QUERIES = [
    query for query in QUERIES.values() if query.__module__ == estimates.__name__
]


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The deduplicated transactions are available as ``tx``."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, f"WITH {TRANSACTIONS_CTE} {sql}").to_pylist()
    ]


@pytest.mark.parametrize("query", ESTIMATE_QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(
    spark, empty_dir, odd_dir, large_plans, query
):
    empty_df = query(spark, empty_dir)
    populated_df = query(spark, odd_dir)
    assert (collect_dicts(empty_df), empty_df.dtypes) == ([], populated_df.dtypes)
    assert collect_dicts(populated_df)


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    daily_rows = run_exact_query(
        data_dir,
        "SELECT day, count(*), list(DISTINCT accountId) FROM tx WHERE accountId <> '' GROUP BY day",
    )
    accounts_by_day = {day: active for day, _, active in daily_rows}
    result_df = estimates.approx_active_accounts(spark, data_dir)
    assert collect_as_map(result_df, "day", "txCount") == {
        day: count for day, count, _ in daily_rows
    }
    for row in collect_dicts(result_df):
        for window_days in (1, 7, 30):
            active = set().union(
                *(
                    accounts_by_day.get(row["day"] - timedelta(offset), [])
                    for offset in range(window_days)
                )
            )
            assert row[f"accounts{window_days}"] == pytest.approx(
                len(active), rel=0.05, abs=2
            )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = "SELECT transactionType, currency, list_sort(list(abs(amountCents))) FROM tx WHERE amountCents IS NOT NULL"
    groups = {
        (tx_type, currency): amounts
        for tx_type, currency, amounts in run_exact_query(
            data_dir, f"{sql} GROUP BY 1, 2"
        )
    }
    for row in collect_dicts(estimates.approx_amount_quantiles(spark, data_dir)):
        amounts = groups.pop((row["transactionType"], row["currency"]))
        assert (row["txCount"], row["minCents"], row["maxCents"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for percentile in (50, 90, 99):
            min_rank, max_rank = (
                (percentile + tolerance) / 100 * len(amounts)
                for tolerance in (-0.5, 0.5)
            )
            assert (
                row[f"p{percentile}Cents"]
                in amounts[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
            )
    assert not groups


def test_heavy_hitters_include_frequent_and_exclude_rare_counterparties(
    spark, data_dir
):
    sql = f"SELECT strftime(day, '%Y-%m'), {hmac('counterpartyIban')} FROM tx WHERE counterpartyIban <> ''"
    counts = Counter(run_exact_query(data_dir, sql))
    monthly_totals = Counter(month for month, _ in counts.elements())
    actual = values(estimates.approx_heavy_counterparties(spark, data_dir))
    assert {
        key for key, count in counts.items() if count >= monthly_totals[key[0]] / 100
    } <= {row[:2] for row in actual}
    for month, counterparty, total, estimate in actual:
        assert total == monthly_totals[month]
        assert (
            abs(estimate - counts[month, counterparty])
            <= total / 200
            <= counts[month, counterparty]
        )


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    iban = (
        when(row_id % 100 == 0, "heavy")
        .when(row_id % 201 == 0, "light")
        .otherwise(row_id.cast("string"))
    )
    transactions_df = spark.range(1_000_000).select(
        iban.alias("counterpartyIban"), lit(date(2024, 1, 1)).alias("day")
    )
    actual = collect_as_map(
        sketches.find_frequent_counterparties(transactions_df),
        "counterpartyIban",
        "estimatedCount",
    )
    assert actual == pytest.approx({"heavy": 10_000}, abs=2500)


def test_approx_seen_ids_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    is_incoming = "receivedAt >= TIMESTAMPTZ '2024-10-01 00:00:00+00'"
    exact_rows = run_exact_query(
        data_dir,
        f"""SELECT transactionId, count(DISTINCT messageSeq) FILTER ({is_incoming}) AS copies, bool_or(NOT {is_incoming})
        FROM transaction_events WHERE transactionId <> '' GROUP BY 1 HAVING copies > 0""",
    )
    result_df = estimates.approx_seen_ids(spark, data_dir)
    maybe_seen = collect_as_map(result_df, "transactionId", "maybeSeen")
    assert collect_as_map(result_df, "transactionId", "copies") == {
        tx_id: count for tx_id, count, _ in exact_rows
    }
    assert all(maybe_seen[tx_id] for tx_id, _, was_seen in exact_rows if was_seen)
    false_positive_flags = [
        maybe_seen[tx_id] for tx_id, _, was_seen in exact_rows if not was_seen
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_category_model_beats_majority_class_baseline_on_holdout(
    spark, large_sample_dir
):
    labelled = run_exact_query(
        large_sample_dir,
        """SELECT transactionId, day >= DATE '2024-10-01', min(category)
        FROM tx JOIN category_labels USING (transactionId) GROUP BY 1, 2 HAVING count(DISTINCT category) = 1""",
    )
    [(majority_class, _)] = Counter(
        category for _, is_holdout, category in labelled if not is_holdout
    ).most_common(1)
    holdout = {
        tx_id: category for tx_id, is_holdout, category in labelled if is_holdout
    }
    predictions = {
        row["transactionId"]: row
        for row in collect_dicts(
            estimates.spend_category_model(spark, large_sample_dir)
        )
    }
    correct_count = sum(
        predictions[tx_id]["category"] == category
        for tx_id, category in holdout.items()
    )
    assert [(len(predictions),)] == run_exact_query(
        large_sample_dir, "SELECT count(*) FROM tx WHERE day >= DATE '2024-10-01'"
    )
    assert correct_count >= list(holdout.values()).count(majority_class) + 0.5 * len(
        holdout
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())


@pytest.mark.parametrize(
    ("earlier_labels", "expected"),
    [(["rent", None], "rent"), (["rent", "dining"], None)],
)
def test_category_model_trains_only_on_consistent_labels_before_cutoff(
    spark, tmp_path, earlier_labels, expected
):
    null_features = dict.fromkeys(
        ["amountCents", "transactionType", "counterpartyIban"]
    )
    events = [event(1), event(2, "later", occurredAt="2024-10-01", **null_features)]
    labels = [
        {"transactionId": "t1", "category": category} for category in earlier_labels
    ]
    labels.append({"transactionId": "later", "category": "salary"})
    data_dir = write_tables(tmp_path, transaction_events=events, category_labels=labels)
    assert values(
        estimates.spend_category_model(spark, data_dir), "transactionId", "category"
    ) == [("later", expected)]


def test_category_model_supports_more_than_1000_categories(spark, tmp_path):
    events = [event(n, f"t{n}", counterpartyIban=f"XX{n}") for n in range(1001)]
    events.append(
        event(2000, "later", occurredAt="2024-10-01", counterpartyIban="XX1000")
    )
    labels = [{"transactionId": f"t{n}", "category": f"kind {n}"} for n in range(1001)]
    data_dir = write_tables(tmp_path, transaction_events=events, category_labels=labels)
    predictions = values(
        estimates.spend_category_model(spark, data_dir), "category", "confidence"
    )
    assert predictions == [("kind 1000", pytest.approx((1 + 1 / 1001) / 2))]


def test_segments_explain_most_variance_in_transaction_type_shares(
    spark, large_sample_dir
):
    shares_sql = ", ".join(
        f"count(*) FILTER (transactionType = '{tx_type}') / count(*)"
        for tx_type in SHARE_COLUMN_TYPES.values()
    )
    sql = f"SELECT {hmac('accountId')}, count(*) AS n, {shares_sql} FROM tx WHERE accountId <> '' GROUP BY 1"
    segments_df = estimates.account_segments(spark, large_sample_dir)
    assert values(segments_df.drop("segment")) == sorted(
        run_exact_query(large_sample_dir, f"{sql} HAVING n >= 20")
    )
    accounts_pdf = segments_df.toPandas()
    features = accounts_pdf[list(SHARE_COLUMN_TYPES)]
    within_cluster_sse = (
        ((features - features.groupby(accounts_pdf["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(accounts_pdf["segment"]) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.45 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_historical_mean(spark, large_sample_dir):
    forecast_pdf = estimates.daily_volume_forecast(spark, large_sample_dir).toPandas()
    errors = (
        forecast_pdf[["forecastCount", "baselineCount"]]
        .sub(forecast_pdf["actualCount"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecastCount"] <= 0.8 * errors["baselineCount"]


def test_forecast_covers_every_type_and_day_without_data_leakage(
    spark, data_dir, tmp_path
):
    counts = Counter(
        run_exact_query(
            data_dir,
            "SELECT transactionType, day FROM tx WHERE transactionType IS NOT NULL",
        )
    )
    training_counts = Counter(
        tx_type
        for tx_type, day in counts.elements()
        if date(2024, 1, 1) <= day <= date(2024, 12, 3)
    )
    horizon = [date(2024, 12, day) for day in range(4, 32)]
    forecast_df = estimates.daily_volume_forecast(spark, data_dir)
    expected = [
        (tx_type, day, total / 338, counts[tx_type, day])
        for tx_type, total in training_counts.items()
        for day in horizon
    ]
    assert values(forecast_df.drop("forecastCount")) == sorted(expected)

    surge_events = [
        event(-(10**6) - n, f"surge{n}", occurredAt="2024-12-04") for n in range(500)
    ]
    surge_dir = write_tables(
        tmp_path,
        transaction_events=read_input_rows(data_dir, "transaction_events")
        + surge_events,
    )
    forecasts = values(
        estimates.daily_volume_forecast(spark, surge_dir), "forecastCount"
    )
    assert forecasts == pytest.approx(values(forecast_df, "forecastCount"))
    assert all(0 <= forecast < math.inf for forecast in forecasts)


def test_each_anomaly_type_gets_higher_score_and_matching_reason(spark, tmp_path):
    baseline_events = [event(n, f"old{n}", amountCents=-1200 - n) for n in range(60)]
    cases = {
        "usual": {},
        "amount": {"amountCents": -900_000},
        "hour": {"occurredAt": "2024-11-01T03:00:00Z"},
        "counterparty": {"counterpartyIban": "XX99"},
    }
    defaults = {"occurredAt": "2024-11-01T09:00:00Z"}
    new_events = [
        event(n, name, **defaults | overrides)
        for n, (name, overrides) in enumerate(cases.items(), start=100)
    ]
    scored_df = estimates.unusual_activity_score(
        spark, write_tables(tmp_path, transaction_events=baseline_events + new_events)
    )
    rows = {row["transactionId"]: row for row in collect_dicts(scored_df)}
    normal_row = rows.pop("usual")
    assert sorted(rows) == ["amount", "counterparty", "hour"]
    assert all(
        row["reason"] == name and row["score"] > normal_row["score"] + 2
        for name, row in rows.items()
    )


def test_injected_amount_outliers_rank_among_top_anomalies(
    spark, large_sample_dir, tmp_path
):
    events = read_input_rows(large_sample_dir, "transaction_events")
    sql = "SELECT transactionId FROM tx WHERE day >= DATE '2024-10-01' AND amountCents < 0 AND accountId <> ''"
    outlier_ids = {
        tx_id
        for (tx_id,) in run_exact_query(large_sample_dir, f"{sql} ORDER BY 1 LIMIT 200")
    }
    for row in events:
        if row["transactionId"] in outlier_ids and row["amountCents"]:
            row["amountCents"] *= 1000
    scored_df = estimates.unusual_activity_score(
        spark, write_tables(tmp_path, transaction_events=events)
    )
    ranked_ids = [
        tx_id for _, tx_id in reversed(values(scored_df, "score", "transactionId"))
    ]
    assert len(
        outlier_ids.intersection(ranked_ids[: len(ranked_ids) // 20])
    ) >= 0.7 * len(outlier_ids)


def test_name_variants_resolve_to_counterparty_unless_ambiguous(spark):
    with_iban = [("Fennel Foods", "XX1")] * 3 + [
        ("Fennel Foods #12", "xx 1"),
        ("Fennel Forge", "XX2"),
    ]
    without_iban = [
        "TILL*FENNEL FOODS",
        "Fennel Foo",
        "Fenel Foods",
        "Fennel Fo",
        "Heron Cabs",
        "Heron Cabs",
        "Hern Cabs",
    ]
    counterparties = with_iban + [(name, None) for name in without_iban]
    events = [
        event(n, counterpartyName=name, counterpartyIban=iban)
        for n, (name, iban) in enumerate(counterparties)
    ]
    resolved_df = resolve_counterparties(frame("transaction_events", events), KEY)
    assert values(
        resolved_df, "counterpartyName", "canonicalName", "matchedBy", "txCount"
    ) == [
        ("Fenel Foods", "Fennel Foods", "similar_name", 1),
        ("Fennel Fo", "Fennel Fo", "name_only", 1),
        ("Fennel Foo", "Fennel Foods", "similar_name", 1),
        ("Fennel Foods", "Fennel Foods", "iban", 3),
        ("Fennel Foods #12", "Fennel Foods", "iban", 1),
        ("Fennel Forge", "Fennel Forge", "iban", 1),
        ("Hern Cabs", "Heron Cabs", "name_only", 1),
        ("Heron Cabs", "Heron Cabs", "name_only", 2),
        ("TILL*FENNEL FOODS", "Fennel Foods", "same_name", 1),
    ]
    assert dict(values(resolved_df, "canonicalName", "counterpartyId"))[
        "Fennel Foods"
    ] == digest("XX1")


def test_fuzzy_matching_handles_short_names(spark):
    counterparties = [("Bakerly", "XX1"), ("Oak", "XX2"), ("Oat", "XX3")] * 2
    counterparties += [("Bakrly", None), ("Oa", None), ("Oaks", None)]
    events = [
        event(n, counterpartyName=name, counterpartyIban=iban)
        for n, (name, iban) in enumerate(counterparties)
    ]
    resolved_df = resolve_counterparties(frame("transaction_events", events), KEY)
    canonical_names = collect_as_map(resolved_df, "counterpartyName", "canonicalName")
    assert [canonical_names[name] for name in ("Bakrly", "Oaks", "Oa")] == [
        "Bakerly",
        "Oak",
        "Oa",
    ]


def test_name_matching_meets_precision_and_recall_with_held_out_ibans(
    spark, large_sample_dir
):
    transactions_df = last_copies(read_events(spark, large_sample_dir)).where(
        col("counterpartyIban") != ""
    )
    ids_by_name = defaultdict(set)
    for row in collect_dicts(resolve_counterparties(transactions_df, KEY)):
        if row["counterpartyName"] != row["canonicalName"]:
            ids_by_name[row["counterpartyName"]].add(row["counterpartyId"])
    holdout_names = sorted(ids_by_name)[::5]
    iban = when(~col("counterpartyName").isin(holdout_names), col("counterpartyIban"))
    resolved_df = resolve_counterparties(
        transactions_df.withColumn("counterpartyIban", iban), KEY
    )
    matched = collect_as_map(
        resolved_df.where(col("matchedBy").endswith("_name")),
        "counterpartyName",
        "counterpartyId",
    )
    correct_count = sum(
        counterparty_id in ids_by_name[name]
        for name, counterparty_id in matched.items()
    )
    assert correct_count >= 0.98 * len(matched)
    assert correct_count >= 0.85 * len(holdout_names)
