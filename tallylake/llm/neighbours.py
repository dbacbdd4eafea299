"""Approximate nearest neighbour search by cosine similarity, using randomly shifted Hilbert curves.

For each curve, the normalized vectors are projected onto a few random axes, randomly shifted and sorted by Hilbert
key. Spark range-partitions all curves together, which keeps partitions balanced even when the vectors are clustered.
A query's candidates are the rows in a window around its position on each curve; these are merged and reranked exactly.

The required window size depends on the data, so it is calibrated: a sample of queries is answered by brute force, and
the smallest window that reaches the target recall on that sample is used. Vectors are deduplicated before indexing,
so large numbers of duplicates neither crowd out other candidates nor inflate the window size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    from_json,
    greatest,
    inline,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallylake.llm.batches import flat
from tallylake.operators.skew import lookup
from tallylake.sources.scratch import materialize

_AXES, _BITS = 16, 8
_FIT_ROWS = 4096
_BLOCK_ROWS = 1024
_PAGE_ROWS = (64, 4096)
_QUERIES_PER_PAGE = 16_384
_MATCHES = "query_id long, vec_id long, score double"
# Number of low bits of monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class CurveIndex:
    """Materialized index of ``size`` distinct ``vectors``, with their position on each curve in ``places``.

    Each vector is identified by the smallest id among its duplicates. ``members`` maps ``vec_id`` to that ``first_id``.
    """

    vectors: DataFrame
    members: DataFrame
    places: DataFrame
    size: int


def build_index(embeddings: DataFrame, curves: int = 32, seed: int = 0) -> CurveIndex:
    """Index every valid ``embedding`` on each curve. Only the axis scaling is fitted on a sample (about 4096 rows).

    Rows without a ``vec_id`` are dropped, as are vectors that are null, all zero, contain a null or non-finite value,
    or differ from the most common dimension. For duplicate ids, the vector that sorts first is kept.
    Ties between Hilbert keys are broken by id. Other columns are ignored.
    """
    input_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = input_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    dim = valid_df.agg(mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    same_dim_df = valid_df.filter(F.size("embedding") == dim)
    vectors_by_id = materialize(
        same_dim_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    dedup_aggs = [F.min("vec_id").alias("first_id"), F.count("*").alias("rows")]
    distinct_df = materialize(vectors_by_id.groupBy("embedding").agg(*dedup_aggs))
    members = lookup(vectors_by_id, distinct_df.filter(col("rows") > 1), ["embedding"])
    members = materialize(
        members.select("vec_id", coalesce("first_id", "vec_id").alias("first_id"))
    )
    vectors = distinct_df.select(col("first_id").alias("vec_id"), "embedding")
    size = vectors.count()
    if not size:
        empty_positions = vectors.select(
            "vec_id", lit(0).alias("curve"), lit(0).alias("position")
        )
        return CurveIndex(vectors, members, empty_positions, 0)

    rng = np.random.default_rng(seed)
    axes = np.hstack(
        [np.linalg.qr(rng.normal(size=(dim, _AXES)))[0] for _ in range(curves)]
    )
    sample = (
        _l2_normalize(
            _sample_vectors(vectors, size, _FIT_ROWS, seed).toArrow().sort_by("vec_id")
        )
        @ axes
    )
    projection_params = (
        axes,
        sample.mean(axis=0),
        sample.std(axis=0) + 1e-9,
        rng.random(axes.shape[1]),
    )
    params_bc = embeddings.sparkSession.sparkContext.broadcast(projection_params)
    keyed_df = vectors.mapInArrow(
        lambda rows: _keys(rows, curves, *params_bc.value),
        "curve long, key binary, vec_id long",
    )
    return CurveIndex(
        vectors, members, _assign_curve_positions(materialize(keyed_df), size), size
    )


def nearest_neighbours(
    index: CurveIndex,
    is_query: Column,
    count: int = 5,
    recall: float = 0.96,
    probes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each indexed row whose ``vec_id`` satisfies ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision cosine similarity as ``score``.
    Self-matches are excluded and ties go to the smaller id. If there are at most ``count`` other rows, all are
    returned. The window size is calibrated to reach ``recall`` on a sample of about ``probes`` queries. The result is
    empty if there are no queries or no vectors.
    """
    query_members = index.members.filter(is_query)
    canonical_ids = query_members.select(col("first_id").alias("vec_id")).distinct()
    queries = materialize(index.vectors.join(canonical_ids, "vec_id"))
    candidates = _search_windows(
        index, queries, count, recall, probes, seed
    ).withColumnRenamed("vec_id", "first_id")

    # Among duplicate vectors, only the smallest ids can reach the top k. Keep one extra to allow for the self-match.
    duplicate_rank = row_number().over(Window.partitionBy("first_id").orderBy("vec_id"))
    eligible = index.members.withColumn("place", duplicate_rank).filter(
        col("place") <= count + 1
    )
    nearest = candidates.join(eligible, "first_id").groupBy(
        col("query_id").alias("first_id")
    )
    nearest = materialize(
        nearest.agg(collect_list(struct("vec_id", "score")).alias("nearest"))
    )
    matches = lookup(query_members, nearest, ["first_id"]).select(
        col("vec_id").alias("query_id"), inline("nearest")
    )
    return _select_top_k(matches.filter(col("vec_id") != col("query_id")), count)


def _search_windows(
    index: CurveIndex,
    queries: DataFrame,
    count: int,
    recall: float,
    probes: int,
    seed: int,
) -> DataFrame:
    """Return the ``count + 1`` nearest vectors in each indexed query's windows, which include the query itself."""
    num_queries = queries.count()
    radius = estimate_window_for_recall(
        index, _sample_vectors(queries, num_queries, probes, seed), count, recall
    )
    page_rows = int(np.clip(radius // 2, *_PAGE_ROWS))
    # Wide windows send many queries to each page, so split the queries into blocks and replicate the page per block.
    num_blocks = (
        num_queries
        * min(2 * radius + page_rows, index.size)
        // (max(index.size, 1) * _QUERIES_PER_PAGE)
        + 1
    )

    def get_page(offset: int) -> Column:
        position = least(
            greatest(col("position") + offset, lit(0)), lit(index.size - 1)
        )
        return floor(position / page_rows)

    def group_by_page(vectors: DataFrame, pages: Column, block: Column) -> GroupedData:
        # Aliasing gives each side distinct column references, which is required to cogroup a table with itself.
        columns = [col(name).alias(name) for name in ("curve", "vec_id", "embedding")]
        with_vectors = index.places.join(vectors, "vec_id").select(
            *columns, pages.alias("page"), block.alias("block")
        )
        return with_vectors.groupBy("curve", "page", "block")

    query_block = pmod(F.hash("vec_id"), lit(num_blocks))
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
    query_groups = group_by_page(
        queries, explode(sequence(get_page(-radius), get_page(radius))), query_block
    )
    cogrouped = query_groups.cogroup(
        group_by_page(index.vectors, get_page(0), all_blocks)
    )
    return _select_top_k(
        cogrouped.applyInArrow(
            lambda query_rows, rows: _nearest(query_rows, rows, count + 1), _MATCHES
        ),
        count + 1,
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Find exact neighbours by brute force, including self-matches. ``queries`` is broadcast, so it must be small."""
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest(queries_bc.value, batch, count).to_batches()

    return _select_top_k(vectors.mapInArrow(search_partition, _MATCHES), count)


def estimate_window_for_recall(
    index: CurveIndex, probes: DataFrame, count: int, recall: float
) -> int:
    """Estimate the window radius, in rows, at which the curves together reach ``recall`` on the probe queries."""
    ground_truth = [
        row
        for row in exact_neighbours(index.vectors, probes, count + 1).collect()
        if row.query_id != row.vec_id
    ]
    if not ground_truth:
        return count
    # Passing the ids as a SQL string takes one JVM call instead of several per id.
    ids_sql = ", ".join(
        {str(row[name]) for row in ground_truth for name in ("query_id", "vec_id")}
    )
    curve_positions = sort_array(collect_list(struct("curve", "position")))["position"]
    positions = dict(
        index.places.filter(f"vec_id IN ({ids_sql})")
        .groupBy("vec_id")
        .agg(curve_positions)
        .collect()
    )
    min_gaps = [
        np.abs(np.subtract(positions[row.query_id], positions[row.vec_id])).min()
        for row in ground_truth
    ]
    return max(int(np.quantile(min_gaps, recall, method="higher")), count)


def hilbert_keys(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, as big-endian bytes.

    Uses Skilling's algorithm ("Programming the Hilbert curve", 2004), vectorized over all rows.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


def _keys(
    batches: Iterable[pa.RecordBatch],
    curves: int,
    axes: np.ndarray,
    means: np.ndarray,
    stddevs: np.ndarray,
    shifts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            # Approximate the normal CDF so that vectors are spread roughly evenly across the grid cells.
            cdf_values = (
                1 + np.tanh(0.85 * (_l2_normalize(rows) @ axes - means) / stddevs)
            ) / 2
            cells = ((cdf_values + shifts) * (1 << (_BITS - 1))).astype(np.uint8)
            keys = np.ascontiguousarray(
                hilbert_keys(cells.reshape(len(rows) * curves, -1))
            )
            keys = pa.Array.from_buffers(
                pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
            )
            curve_ids = np.tile(np.arange(curves), len(rows))
            ids = np.repeat(rows["vec_id"].to_numpy(), curves)
            yield pa.record_batch(
                {"curve": curve_ids, "key": keys.cast(pa.binary()), "vec_id": ids}
            )


def _assign_curve_positions(keyed_df: DataFrame, size: int) -> DataFrame:
    """Number each curve's rows in key order by adding range partition offsets to partition-local row numbers."""
    sort_cols = ["curve", "key", "vec_id"]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered_df = materialize(
        sorted_df.select(
            "vec_id", "curve", monotonically_increasing_id().alias("number")
        )
    )
    partition_id = shiftright("number", _ROW_BITS).cast("int")
    counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(max(counts))), initial=0)
    )
    global_index = from_json(lit(str(offsets)), "array<long>")[partition_id] + col(
        "number"
    ) % (1 << _ROW_BITS)
    return numbered_df.select(
        "vec_id", "curve", (global_index % size).alias("position")
    )


def _sample_vectors(
    vectors: DataFrame, size: int, sample_size: int, seed: int
) -> DataFrame:
    return vectors.filter(
        pmod(xxhash64(lit(seed), "vec_id"), lit(max(size, 1))) < sample_size
    )


def _l2_normalize(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = flat(rows["embedding"]).astype(np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, count: int
) -> pa.Table:
    """Return each query's ``count`` nearest neighbours among ``rows``."""
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        vectors = _l2_normalize(rows)
        for start in range(0, len(queries), _BLOCK_ROWS // 4):
            block = queries.slice(start, _BLOCK_ROWS // 4)
            matches.append(
                _nearest_in_block(
                    block["vec_id"].to_numpy(),
                    _l2_normalize(block),
                    ids,
                    vectors,
                    count,
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        names=["query_id", "vec_id", "score"],
    )


def _nearest_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Rounding in a matrix product varies by position, so use it only to select candidates. Their scores are then
    # recomputed deterministically, so that a pair has the same score in every window.
    approx_scores = queries @ vectors.T
    kth = max(len(ids) - count, 0)
    query_idx, vector_idx = np.nonzero(
        approx_scores >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
    )
    scores = np.concatenate(
        [
            (queries[query_idx[block]] * vectors[vector_idx[block]]).sum(axis=1)
            for block in _blocks(len(vector_idx))
        ]
    ).clip(-1, 1)
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    top_k = order[_rank_within_group(query_idx[order]) < count]
    return query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]


def _blocks(total: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_ROWS) for start in range(0, total + 1, _BLOCK_ROWS)
    ]


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _select_top_k(matches: DataFrame, count: int) -> DataFrame:
    """Keep each query's top ``count`` distinct matches. Filtering on rank lets tasks prune rows before the shuffle."""
    rank = (
        dense_rank()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= count)
        .distinct()
    )
