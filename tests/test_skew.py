"""Tests that skew-handling plans return exact results and distribute hot keys across partitions."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallylake.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from tallylake.operators.quantiles import (
    discrete_percentile,
    build_histogram,
    with_cumulative_counts,
)
from tallylake.operators.sizing import (
    BROADCAST_BYTES,
    SMALL_INPUT_BYTES,
    fits_broadcast,
)
from tallylake.operators.skew import (
    SALT_COLUMN,
    KeySalter,
    lead_row,
    sum_over_key,
    lookup,
    lag_row,
    running_sum,
    with_skew_safe_windows,
)
from tests.support import collect_as_map, settings, values

ROW_COUNT = 1800


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, concat(lit("key"), row_id % 100)
    )
    sort_key = (row_id * 7919 % 50 - 25).alias("major")
    return spark.range(ROW_COUNT, numPartitions=4).select(
        "id", key.alias("key"), sort_key, (row_id % 7 - 3).alias("value")
    )


@pytest.fixture(params=["plain", "large"])
def either_plans(request):
    if request.param == "large":
        request.getfixturevalue("large_plans")


def test_skew_safe_windows_match_standard_windows(skewed, large_plans):
    window = Window.partitionBy("key").orderBy("major", "id")
    expected_df = skewed.withColumns(
        {
            "before": lag(struct("id")).over(window),
            "after": lead(struct("id")).over(window),
            "soFar": F.sum("value").over(window),
            "total": F.sum("value").over(Window.partitionBy("key")),
        }
    )
    window_functions = {
        "before": lag_row("id"),
        "after": lead_row("id"),
        "soFar": running_sum("value"),
    }
    actual_df = with_skew_safe_windows(
        skewed,
        ["key"],
        ["major", "id"],
        **window_functions,
        total=sum_over_key("value"),
    )
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_skew_safe_windows_split_hot_keys_across_partitions(spark, skewed, large_plans):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        windowed_df = with_skew_safe_windows(
            skewed, ["key"], ["major", "id"], before=lag_row("id")
        )
        partition_counts_df = windowed_df.groupBy(spark_partition_id()).agg(
            count("before").alias("rows")
        )
        assert max(values(partition_counts_df, "rows")) < ROW_COUNT / 4


def test_only_hot_keys_are_salted(skewed, large_plans):
    salter = KeySalter(skewed, ["key"])
    salt_counts = collect_as_map(
        salter.scatter(skewed)
        .groupBy("key")
        .agg(count_distinct(SALT_COLUMN).alias("salts")),
        "key",
        "salts",
    )
    assert min(salt_counts.pop("hot"), salt_counts.pop(None)) > 10
    assert set(salt_counts.values()) == {1}


def test_salting_distributes_exact_duplicates(spark, large_plans):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=16).select(
        lit("hot").alias("key")
    )
    assert (
        len(
            set(
                values(
                    KeySalter(duplicates_df, ["key"]).scatter(duplicates_df),
                    SALT_COLUMN,
                )
            )
        )
        > 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_salted_and_broadcast_lookups_match_standard_join(
    spark, skewed, large_plans, how, broadcast_bytes
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("key7", 3), ("unused", 4)], "key string, found int"
    )
    with settings(spark, {SMALL_INPUT_BYTES: 1 << 30}):
        expected = values(lookup(skewed, lookup_df, ["key"], how))
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert values(lookup(skewed, lookup_df, ["key"], how)) == expected


@pytest.mark.parametrize("wrap", [lambda column: column, array])
def test_broadcast_check_uses_byte_size_not_row_count(spark, wrap):
    with settings(spark, {BROADCAST_BYTES: 1000}):
        assert fits_broadcast(
            spark.range(2).select(wrap(lit("x" * 400)).alias("value"))
        )
        assert not fits_broadcast(
            spark.range(2).select(wrap(lit("x" * 600)).alias("value"))
        )


def test_quantiles_are_exact(skewed, either_plans):
    percentiles = [discrete_percentile("size", percent) for percent in (1, 50, 95, 100)]
    input_df = skewed.withColumn("size", col("id") * col("id") % 401)
    actual_df = (
        with_cumulative_counts(
            build_histogram(input_df, ["key"], "size"), ["key"], "size"
        )
        .groupBy("key")
        .agg(array(*percentiles).alias("cuts"))
    )
    sizes_by_key = defaultdict(list)
    for key, size in values(input_df, "key", "size"):
        sizes_by_key[key].append(size)
    expected = {
        key: [sizes[-(-p * len(sizes) // 100) - 1] for p in (1, 50, 95, 100)]
        for key, sizes in sizes_by_key.items()
    }
    assert collect_as_map(actual_df, "key", "cuts") == expected


def test_connected_components_on_long_chain_and_large_star(spark, either_plans):
    chain = [f"c{n:04d}" for n in range(400)]
    star = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "s7") for leaf in star),
        ("a", "b"),
        ("b", "a"),
        ("loop", "loop"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in values(
        connected_components(spark.createDataFrame(edges, "src string, dst string"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"a", "b"},
        set(star),
        set(chain),
    ]


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, either_plans, iterations):
    rng, num_nodes = random.Random(0), 40
    edges = [
        (rng.choice([0, rng.randrange(30)]), n % num_nodes, rng.randint(1, 9))
        for n in range(200)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[src, dst] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    actual_df = page_rank(
        spark.createDataFrame(edges, "src int, dst int, weight int"),
        iterations,
        damping=0.85,
    )
    assert collect_as_map(actual_df, "node", "score") == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )


def test_paths_respect_time_order_and_prefer_earlier_arrival_over_fewer_hops(
    spark, either_plans
):
    day1, day2, day3 = (date(2024, 1, 1) + timedelta(days) for days in range(3))
    long_path = ["source", *(f"n{n}" for n in range(12)), "middle"]
    edges = [(src, dst, day2) for src, dst in zip(long_path, long_path[1:])]
    edges += [
        ("source", "middle", day3),
        ("middle", "end", day2),
        ("middle", "too early", day1),
    ]
    edges += [("end", "n0", day2), ("end", "source", day3)]
    actual_df = find_earliest_arrivals(
        spark.createDataFrame(edges, "src string, dst string, day date"), "source"
    )
    assert collect_as_map(actual_df, "node", "earliestDay") == dict.fromkeys(
        [*long_path[1:], "end"], day2
    )
