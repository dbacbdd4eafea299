import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.llm import neighbours, queries
from tallylake.llm.neighbours import build_index, nearest_neighbours
from tests.support import read_input_rows, values


def embeddings(rows) -> DataFrame:
    vectors_df = SparkSession.active().createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return vectors_df.withColumns(
        dict.fromkeys(["key", "curve", "position", "page", "score"], lit("extra"))
    )


def brute_force_neighbours(
    vectors: np.ndarray, query_stride: int
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbour_scores = {}
    for query_id in range(0, len(unit_vectors), query_stride):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        scores[query_id] = -2
        neighbour_scores |= {
            (query_id, vec_id): scores[vec_id]
            for vec_id in np.argsort(-scores, kind="stable")[:5]
        }
    return neighbour_scores


def compute_recall(result_df: DataFrame, ground_truth: dict) -> float:
    rows = values(result_df)
    assert [rank for _, rank, _, _ in rows] == [1, 2, 3, 4, 5] * (
        len(ground_truth) // 5
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in rows
        if (query_id, vec_id) in ground_truth
    }
    assert hits == pytest.approx({pair: ground_truth[pair] for pair in hits}, abs=1e-12)
    return len(hits) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [bytes(key) for key in neighbours.hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(keys)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_low_rank_data_reaches_high_recall_with_narrow_windows(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(10_000, 6)) @ rng.normal(size=(6, 32))
    index = build_index(embeddings(enumerate(vectors.tolist())), curves=12)
    is_query = col("vec_id") % 20 == 0
    assert values(index.places.filter("curve = 11"), "position") == list(range(10_000))
    assert (
        neighbours.estimate_window_for_recall(
            index, index.vectors.filter(is_query), count=5, recall=0.96
        )
        < 50
    )
    assert (
        compute_recall(
            nearest_neighbours(index, is_query, probes=100),
            brute_force_neighbours(vectors, 20),
        )
        > 0.9
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(8).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    index = build_index(embeddings(enumerate(vectors.tolist())), curves=8)
    result_df = nearest_neighbours(index, col("vec_id") % 50 == 0)
    assert values(result_df.filter("query_id = 1200"), "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 6),
        (4, 9),
        (5, 12),
    ]
    assert compute_recall(result_df, brute_force_neighbours(vectors, 50)) > 0.9


def test_duplicate_vectors_share_one_index_entry_and_keep_windows_narrow(
    spark, large_plans
):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 32))
    vectors[::3], vectors[[50, 101]] = vectors[0], vectors[100]
    index = build_index(embeddings(enumerate(vectors.tolist())), curves=12)
    is_query = col("vec_id") % 50 == 0
    assert (index.size, index.members.count()) == (1999, 3000)
    assert (
        neighbours.estimate_window_for_recall(
            index, index.vectors.filter(is_query), count=5, recall=0.96
        )
        < 50
    )
    result_df = nearest_neighbours(index, is_query)
    assert values(result_df.filter("query_id = 100 AND rank <= 2"), "vec_id") == [
        50,
        101,
    ]
    assert compute_recall(result_df, brute_force_neighbours(vectors, 50)) > 0.9


def test_batched_queries_return_same_neighbours(spark, monkeypatch):
    index = build_index(
        embeddings(enumerate(np.random.default_rng(9).normal(size=(600, 8)).tolist())),
        curves=4,
    )
    expected = values(nearest_neighbours(index, lit(True), probes=20))
    monkeypatch.setattr(neighbours, "_QUERIES_PER_PAGE", 30)
    assert values(nearest_neighbours(index, lit(True), probes=20)) == expected


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [5.0, 0.0]),
        *[(3, [0.0, -2.0])] * 2,
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=50)]
    result_df = nearest_neighbours(
        build_index(embeddings(rows)), col("vec_id") % 50 == 0
    )
    assert values(result_df) == [(0, 1, 1, 0.0), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        nearest_neighbours(
            build_index(embeddings(rows), curves=2), col("vec_id") == 0
        ).count()
        == 0
    )


def test_recall_on_sample_data(spark, large_sample_dir):
    rows = sorted(
        read_input_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    report = queries.nearest_embeddings(spark, large_sample_dir)
    assert report.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            report,
            brute_force_neighbours(np.array([row["embedding"] for row in rows]), 50),
        )
        > 0.9
    )
