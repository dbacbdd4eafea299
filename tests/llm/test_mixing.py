import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallylake.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    split_words,
    write_corpus,
)
from tests.support import collect_dicts, collect_as_map, values


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 1000, "c": 140, None: 5}
    weights = {"a": 3, "b": 1, "c": 2}
    assert mixing.compute_source_targets(sizes, weights, Fraction(600), 2) == {
        "a": 20,
        "b": 300,
        "c": 280,
        None: 0,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_source_targets({"a": 1}, {"a": -1}, Fraction(1), 1)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_small_budget_fit_matches_brute_force_optimum(histogram, budget_fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = round(budget_fraction * int(lengths @ counts))
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all() and abs(
        lengths @ selected_counts - budget
    ) == min_error


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(3000)
    counts = 10**7 // (lengths + 10)
    budget = int(lengths @ counts) * 2 // 5 + 1
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert np.abs(selected_counts[1:] / counts[1:] - 0.4).max() < 0.01


def test_very_large_document_is_selected_when_budget_requires_it():
    lengths = np.array([1_000_000, 10])
    counts = np.array([1, 20_000])
    assert mixing.fit_budget(lengths, counts, 1_100_000).tolist() == [1, 10_000]


def test_mix_with_edge_cases_meets_targets_regardless_of_partitioning(
    spark, large_plans
):
    rng = random.Random(4)
    rows = [
        make_document(
            doc_id, "w " * rng.randint(1, 40), source=rng.choice(["a", "b", None])
        )
        for doc_id in range(300)
    ]
    rows += [make_document(doc_id, "w " * 7, source="b") for doc_id in range(300, 900)]
    rows += [make_document(None, text, source=None) for text in EDGE_CASE_TEXTS] + [
        rows[0],
        rows[0],
        make_document(1, "w w"),
    ]
    weights = {"a": 3, "b": 1, None: 1}

    plan = mixing.plan_mix(
        make_corpus_df(rows), weights, total_share=1.2, max_repeats=2, slice_rows=50
    )
    repartitioned_plan = mixing.plan_mix(
        make_corpus_df(rows[::-1], partitions=7),
        weights,
        total_share=1.2,
        max_repeats=2,
        slice_rows=50,
    )
    assert values(plan, "doc_id", "size", "copies") == values(
        repartitioned_plan, "doc_id", "size", "copies"
    )
    assert set(values(plan, "copies")) == {0, 1, 2}

    mixed_df = mixing.apply_mix(make_corpus_df(rows), plan)
    assert mixed_df.columns == make_corpus_df(rows).columns
    words_per_source = Counter()
    for source, text in values(mixed_df, "source", "text"):
        words_per_source[source] += len(split_words(text))
    targets = collect_as_map(
        plan.select("source", "target").distinct(), "source", "target"
    )
    assert words_per_source == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(
        1.2 * sum(len(split_words(row["text"])) for row in rows)
    )


def test_seed_determines_sample_among_equal_length_documents(spark):
    docs = make_corpus_df([make_document(doc_id, "same") for doc_id in range(100)])
    plans = [
        mixing.plan_mix(docs, {"a": 1}, 0.5, size=col("n_chars"), seed=seed)
        for seed in (1, 2)
    ]
    first_ids, second_ids = (
        values(plan.filter("copies = 1"), "doc_id") for plan in plans
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.apply_mix(
            make_corpus_df([]), queries.plan_training_mix(make_corpus_df([]))
        ).count()
        == 0
    )


def test_report_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ["B", "a", "￿", "\U0001f600", None]
    rows = [
        make_document(doc_id, "w " * (1 + doc_id // 5 % 9), source=sources[doc_id % 5])
        for doc_id in range(450)
    ]
    report = collect_dicts(queries.source_mix(spark, write_corpus(tmp_path, rows)))
    assert {row["source"]: row["target"] for row in report} == dict(
        zip(sources, [900, 393.75, 787.5, 900, 393.75])
    )
    assert len(report) == 450 and {row["source_size"] for row in report} == {450}
    for source in sources:
        source_rows = [row for row in report if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 0.5
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
