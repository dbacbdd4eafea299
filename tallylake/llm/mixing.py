"""Mix sources to target weights by sampling whole documents, treating each token budget as a subset-sum problem.

Each source is repeated in full as many times as its target allows. The remainder is allocated over a histogram of exact
document lengths: mostly proportionally, which preserves the length distribution, and the rest by bounded-knapsack
dynamic programming. A seeded ordering then selects the quota of documents for each length.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    xxhash64,
)

from tallylake.llm.documents import (
    document_key,
    text,
    unique_column_name,
    join_lookup_column,
    words,
)
from tallylake.operators.skew import join_null_safe, lookup
from tallylake.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Tokens of each budget reserved for the exact knapsack solver.
_KNAPSACK_TOKEN_BUDGET = 1 << 14
_GROUP_COLUMNS = ["source", "length"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
    slice_rows: int = 512,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A budget of ``total_share`` times the corpus size is allocated by ``weights``: a mapping, or a function that
    builds one from the sources in code point order. No document is included more than ``max_repeats`` times; see
    ``compute_source_targets``. ``size`` is a document's token count and defaults to its word count. The result has
    ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``copies``, ``rows`` and ``key``. It
    is deterministic for a given input and seed, regardless of row order or partitioning. Only one total per source is
    collected to the driver.

    Null is a separate source that sorts last. Sources without a weight are excluded. A null or empty text has size 0
    and is included only in full passes over its source. Duplicate rows with the same id (null or not), text and source
    produce one result row: ``rows`` is their count, all count towards the sizes, and they are sampled together.
    Documents are never truncated, so very long ones can make a source miss its target. Other columns are ignored, and
    empty input gives an empty result.
    """
    size = greatest(
        (F.size(words(text())) if size is None else size).cast("long"), lit(0)
    )
    doc_sizes = docs.select(
        document_key("source"),
        col("source").cast("string").alias("source"),
        size.alias("size"),
    )
    deduplicated = doc_sizes.groupBy("key", "source").agg(
        F.max("size").alias("size"), F.count("*").alias("rows")
    )
    sampling_units = materialize(
        deduplicated.withColumn("length", col("size") * col("rows"))
    )
    histogram = materialize(sampling_units.groupBy(*_GROUP_COLUMNS).count())

    source_sizes = dict(
        histogram.groupBy("source").agg(F.sum(col("length") * col("count"))).collect()
    )
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_source_targets(
        source_sizes,
        weights,
        Fraction(total_share) * sum(source_sizes.values()),
        max_repeats,
    )

    def compute_quotas(source_histogram: pa.Table) -> pa.Table:
        source = source_histogram["source"][0].as_py()
        full_passes, remainder = divmod(targets[source], source_sizes[source] or 1)
        quota = fit_budget(
            source_histogram["length"].to_numpy(),
            source_histogram["count"].to_numpy(),
            round(remainder),
            seed,
        )
        source_stats = {
            "passes": full_passes,
            "source_size": source_sizes[source],
            "target": float(targets[source]),
        }
        columns = {
            name: np.full(len(quota), value) for name, value in source_stats.items()
        }
        return pa.table(
            {name: source_histogram[name] for name in source_histogram.column_names}
            | {"quota": quota}
            | columns
        )

    schema = "source string, length long, count long, quota long, passes long, source_size long, target double"
    quotas = materialize(
        histogram.groupBy("source").applyInArrow(compute_quotas, schema)
    )
    ranked = _add_seeded_ranks(
        lookup(sampling_units, quotas, _GROUP_COLUMNS), seed, slice_rows
    )
    copies = (col("passes") + (col("rank") <= col("quota")).cast("long")).alias(
        "copies"
    )
    return ranked.select(
        "key.doc_id", "source", "size", "source_size", "target", copies, "rows", "key"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to the plan's ``copies``, preserving its id and all other columns."""
    joined, copies_column = join_lookup_column(
        docs,
        materialize(plan.select("key", "copies")),
        document_key("source"),
        "copies",
    )
    explode_column = unique_column_name(joined, "copy")
    return joined.withColumn(
        explode_column, explode(array_repeat(lit(0), col(copies_column).cast("int")))
    ).drop(copies_column, explode_column)


def compute_source_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_repeats`` times its size and redistributing the excess."""
    if budget < 0 or max_repeats < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the budget and weights must not be negative, and max_repeats must be at least 1"
        )
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    targets = dict.fromkeys(source_sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: source_sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_repeats * source_sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return a document quota for each distinct length, at most ``counts``, so the total approximates the budget.

    A source of n tokens has at most sqrt(2n) + 1 distinct lengths, so the input is small even for the largest source.
    """
    order = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    quotas = np.zeros(len(lengths), np.int64)
    remaining_tokens = int(lengths @ counts)
    sample_fraction = max(budget - _KNAPSACK_TOKEN_BUDGET, 0) / max(remaining_tokens, 1)
    deficit = 0.0
    for index, length, count in zip(
        order.tolist(), lengths[order].tolist(), counts[order].tolist()
    ):
        remaining_tokens -= length * count
        deficit += sample_fraction * length * count
        min_quota = -((remaining_tokens + _KNAPSACK_TOKEN_BUDGET - budget) // length)
        quotas[index] = quota = min(
            max(round(deficit / length), min_quota, 0), count, budget // length
        )
        deficit -= quota * length
        budget -= quota * length
    order = np.random.default_rng(seed).permutation(order)
    quotas[order] += _bounded_knapsack(lengths[order], (counts - quotas)[order], budget)
    return quotas


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total length is closest to the budget, using binary splitting (bundles of 1, 2, 4, ...)."""
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = []
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count = min(count, 2 * budget // length)
        bundle_size = 1
        while count and not reachable[budget]:
            bundle_size = min(bundle_size, count)
            new_sums = (
                np.flatnonzero(
                    reachable[: -bundle_size * length]
                    & ~reachable[bundle_size * length :]
                )
                + bundle_size * length
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((index, bundle_size))
            count = count - bundle_size
            bundle_size = 2 * bundle_size

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while total:
        index, bundle_size = bundles[backpointers[total]]
        selected_counts[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected_counts


def _add_seeded_ranks(
    sampling_units: DataFrame, seed: int, slice_rows: int
) -> DataFrame:
    """Add each document's pseudorandom ``rank``, from 1 to ``count``, within its source and length group.

    A large group is salted into at most ceil(sqrt(count)) slices, ranked separately and offset by cumulative size.
    """
    sort_hash = xxhash64(lit(seed), "key")
    n_slices = ceil(least(col("count") / slice_rows, sqrt("count")))
    salted = sampling_units.withColumn("slice", pmod(sort_hash, n_slices))
    slice_keys = [*_GROUP_COLUMNS, "slice"]
    slice_offset = F.sum("count").over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy("slice")
    ) - col("count")
    offsets = (
        salted.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, slice_offset.alias("before"))
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(sort_hash, "key")
    )
    return join_null_safe(salted, offsets, slice_keys).withColumn(
        "rank", col("before") + rank_in_slice
    )
