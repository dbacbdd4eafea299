"""Joins and window functions that stay parallel when the key distribution is skewed.

A bounded sample detects the hot keys and determines where to split them. The sample only affects the plan: the
result is exactly the same for any split, or none.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode_outer,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tallylake.functions.json_values import collection_literal
from tallylake.functions.text import ColumnOrName
from tallylake.operators.sizing import fits_broadcast, is_small, get_rows_per_chunk
from tallylake.sources.scratch import materialize

SALT_COLUMN = "_salt"
_CHUNK_COLUMN = "_piece"
_SAMPLES_PER_CHUNK = 8
_MAX_SAMPLES = 100_000


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which null keys match each other. The output key columns come from ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(other_key)) for key, other_key in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class KeySalter:
    """Salts the hot keys of ``rows`` to spread them across join partitions. Other keys get a single salt value."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        boundaries = (
            {} if is_small(rows) else _compute_hot_key_boundaries(rows, keys, order=[])
        )
        salt_counts = collection_literal(
            {key_hash: len(points) + 1 for key_hash, points in boundaries.items()},
            "map<string,int>",
        )
        key_hash = xxhash64(*keys)
        self._pieces = when(
            key_hash.isin(list(boundaries)), salt_counts[key_hash.cast("string")]
        ).otherwise(1)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt each row by its values and partition id, so duplicates spread out too and retries are deterministic."""
        hashable_cols = [
            f.name
            for f in rows.schema
            if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
        ]
        return rows.withColumn(
            SALT_COLUMN,
            pmod(F.hash(*hashable_cols, spark_partition_id()), self._pieces),
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt value of its key."""
        return lookup_df.withColumn(
            SALT_COLUMN, explode_outer(sequence(lit(0), self._pieces - 1))
        )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join the possibly skewed ``rows`` to ``lookup_df``, which has one row per key. Null keys match each other.

    The lookup table is broadcast if it is small enough; otherwise the hot keys are salted. Either side may be read
    twice, so both should be materialized or cached. If ``rows`` is not, pass a materialized DataFrame with the same
    keys as ``like``.
    """
    like = rows if like is None else like
    if is_small(like):
        return join_null_safe(rows, lookup_df, keys, how)
    if fits_broadcast(lookup_df):
        return join_null_safe(rows, broadcast(lookup_df), keys, how)
    salter = KeySalter(like, keys)
    return join_null_safe(
        salter.scatter(rows), salter.replicate(lookup_df), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be evaluated on consecutive chunks of a key's rows and then merged."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_row(*columns: str) -> ChunkedWindowFunction:
    """Build a window function returning the previous row's ``columns`` as a struct, or null for a key's first row."""
    row = struct(*columns)
    return ChunkedWindowFunction(
        inside=lag(row).over,
        summary=lambda position: max_by(row, position),
        across=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_row(*columns: str) -> ChunkedWindowFunction:
    """Build a window function returning the next row's ``columns`` as a struct, or null for a key's last row."""
    row = struct(*columns)
    return ChunkedWindowFunction(
        inside=lead(row).over,
        summary=lambda position: min_by(row, position),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def running_sum(value: ColumnOrName) -> ChunkedWindowFunction:
    """Build a window function that sums ``value`` up to and including the current row. Values must be non-null."""
    return _build_window_sum(value, Window.currentRow)


def sum_over_key(value: ColumnOrName) -> ChunkedWindowFunction:
    """Build a window function that sums ``value`` over all rows with the same key. Values must be non-null."""
    return _build_window_sum(value, Window.unboundedFollowing)


def with_skew_safe_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    **window_fns: ChunkedWindowFunction,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, without sending a hot key to a single task.

    ``order`` must list non-null integer columns that uniquely identify a row within its key. A hot key is split into
    consecutive chunks that are processed in parallel; one summary row per chunk propagates values across boundaries.

    ``rows`` is materialized before hot key detection, unless ``like`` provides a materialized superset to sample.
    """
    boundaries = {}
    if like is None and not is_small(rows):
        rows = materialize(rows)
        boundaries = _compute_hot_key_boundaries(rows, keys, order)
    elif like is not None and not is_small(like):
        boundaries = _compute_hot_key_boundaries(like, keys, order)
        rows = materialize(rows) if boundaries else rows
    if not boundaries:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: fn.inside(key_window) for name, fn in window_fns.items()}
        )

    is_hot_key = xxhash64(*keys).isin(list(boundaries))
    chunk_id = _search_sorted(
        sorted(point for points in boundaries.values() for point in points),
        _sort_position(keys, order),
    )
    summary_window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    cross_chunk_values = (
        rows.filter(is_hot_key)
        .withColumn(_CHUNK_COLUMN, chunk_id)
        .groupBy(*keys, _CHUNK_COLUMN)
        .agg(
            *(fn.summary(struct(*order)).alias(name) for name, fn in window_fns.items())
        )
        .select(
            *keys,
            _CHUNK_COLUMN,
            *(
                fn.across(col(name), summary_window).alias(f"_{name}")
                for name, fn in window_fns.items()
            ),
        )
    )
    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(*order)
    partial_results = rows.withColumn(
        _CHUNK_COLUMN, when(is_hot_key, chunk_id)
    ).withColumns({name: fn.inside(chunk_window) for name, fn in window_fns.items()})
    # Safe to broadcast: the number of chunks is bounded by the sample size.
    return (
        join_null_safe(
            partial_results,
            broadcast(cross_chunk_values),
            [*keys, _CHUNK_COLUMN],
            "left",
        )
        .withColumns(
            {
                name: fn.combine(col(name), col(f"_{name}"))
                for name, fn in window_fns.items()
            }
        )
        .drop(_CHUNK_COLUMN, *(f"_{name}" for name in window_fns))
    )


def _build_window_sum(value: ColumnOrName, frame_end: int) -> ChunkedWindowFunction:
    def sum_over_frame(column: ColumnOrName, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return ChunkedWindowFunction(
        inside=lambda window: sum_over_frame(value, window),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: sum_over_frame(summary, window) - summary,
        combine=lambda partial_sum, offset: partial_sum + coalesce(offset, lit(0)),
    )


def _sort_position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return array(xxhash64(*keys), *(col(name).cast("bigint") for name in order))


def _compute_hot_key_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[int, list]:
    """Map the hash of each key larger than one chunk to the sort positions that split it into evenly sized chunks."""
    row_count = rows.count()
    rows_per_chunk = get_rows_per_chunk(rows.sparkSession)
    if row_count <= rows_per_chunk:
        return {}
    fraction = min(_SAMPLES_PER_CHUNK / rows_per_chunk, _MAX_SAMPLES / row_count, 1.0)
    sample = (
        rows.sample(fraction, seed=0)
        .select(_sort_position(keys, order))
        .limit(2 * _MAX_SAMPLES)
        .collect()
    )
    positions_by_key = defaultdict(list)
    for position in sorted(row[0] for row in sample):
        positions_by_key[position[0]].append(position)
    step = min(_SAMPLES_PER_CHUNK, rows_per_chunk)
    return {
        key_hash: positions[step::step]
        for key_hash, positions in positions_by_key.items()
        if len(positions) > step
    }


def _search_sorted(boundaries: list, position: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than ``position``, using binary search."""
    boundary_array = collection_literal(boundaries, "array<array<bigint>>")
    strides = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) < position, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
