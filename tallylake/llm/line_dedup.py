"""Deduplicate boilerplate lines across documents, such as menus and notices, using only DataFrame operations.

Only line hashes are sorted. They are range-partitioned, with a secondary sort by document and position, so that the
occurrence to keep is processed before its duplicates. The result is one run-length encoded keep bitmap per document,
which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    document_key,
    get_shuffle_partitions,
    text,
    join_lookup_column,
)
from tallylake.sources.scratch import materialize

_HASH_COLUMNS = ["high", "low"]
_SAMPLES_PER_PARTITION = 40


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the ``key`` and keep bitmap of each document with lines to drop. Unaffected documents have no row.

    Texts are split on ``\\n``. Lines are compared by a 128-bit hash after trimming ASCII whitespace and lower-casing
    A-Z. A line of at least ``min_length`` code points that appears in at least ``min_documents`` documents is kept
    only in the one with the largest id, which retains all its occurrences.

    The bitmap is stored as ``flips``: the ascending, zero-based positions at which the bit toggles. The initial state
    is "keep", so ``[2, 5]`` drops lines 2 to 4.

    A null or empty text is one empty line. Rows with the same id count as one document, as do all rows with a null
    id, which rank last. Texts are never truncated, and other columns are ignored.
    """
    occurrences = materialize(_extract_line_occurrences(docs, min_length))
    is_skewed = col("high").isin(_find_skewed_lines(occurrences))
    # Salt skewed lines and prune each bucket first. A document outside its bucket's top ranks cannot rank first
    # overall, and the remaining ones are enough to tell whether the line appears in ``min_documents`` documents.
    salt = pmod(xxhash64("key"), lit(get_shuffle_partitions(docs)))
    salted = _rank_occurrences(
        occurrences.filter(is_skewed).withColumn("slice", salt),
        [*_HASH_COLUMNS, "slice"],
    )
    is_candidate = col("rank") <= min_documents
    ranked = _rank_occurrences(
        occurrences.filter(~is_skewed).union(
            salted.filter(is_candidate).select(occurrences.columns)
        ),
        _HASH_COLUMNS,
    )
    duplicates = ranked.filter((col("rank") > 1) & (col("holders") >= min_documents))

    dropped = duplicates.select("key", "position").union(
        salted.filter(~is_candidate).select("key", "position")
    )
    next_positions = transform("positions", lambda position: position + 1)
    flips = sort_array(
        concat(
            array_except("positions", next_positions),
            array_except(next_positions, "positions"),
        )
    )
    return (
        dropped.groupBy("key")
        .agg(collect_set("position").alias("positions"))
        .select("key", flips.alias("flips"))
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` by each document's bitmap, preserving all rows and columns of ``docs``.

    A text with no dropped lines is unchanged, even if null. A text with every line dropped becomes empty.
    """
    joined, flips_column = join_lookup_column(docs, bitmaps, document_key(), "flips")
    return joined.withColumn(
        "text", filter_lines_by_bitmap(col("text"), col(flips_column))
    ).drop(flips_column)


def deduplicate_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines across documents by running ``build_keep_bitmaps`` and ``apply_keep_bitmaps``."""
    return apply_keep_bitmaps(
        docs, materialize(build_keep_bitmaps(docs, min_length, min_documents))
    )


def filter_lines_by_bitmap(text_column: Column, flips: Column) -> Column:
    """Return the lines that the bitmap keeps, joined by ``\\n``. A null bitmap keeps every line."""

    def select_retained_lines(lines: Column) -> Column:
        starts = array_prepend(_every_other(flips, 1), 0)
        stops = array_append(_every_other(flips, 0), size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda argument so the text is split once instead of once per run.
    retained_lines = transform(array(split(text_column, "\n")), select_retained_lines)[
        0
    ]
    return when(flips.isNull(), text_column).otherwise(array_join(retained_lines, "\n"))


def count_dropped_lines(flips: Column) -> Column:
    """Return the number of lines that a bitmap drops."""
    run_lengths = zip_with(
        _every_other(flips, 0), _every_other(flips, 1), lambda start, stop: stop - start
    )
    return coalesce(
        aggregate(run_lengths, lit(0), lambda acc, length: acc + length), lit(0)
    ).cast("long")


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(document_key(), text()).select(
        "key", posexplode(split("text", "\n"))
    )
    lines = lines.select(
        "key",
        col("pos").alias("position"),
        btrim("col", lit(ASCII_WHITESPACE)).alias("line"),
    )
    eligible_lines = lines.filter(F.length("line") >= min_length).withColumn(
        "line", ascii_lower(col("line"))
    )
    hashes = [xxhash64(lit(name), "line").alias(name) for name in _HASH_COLUMNS]
    return eligible_lines.select(*hashes, "key", "position")


def _find_skewed_lines(occurrences: DataFrame) -> list[int]:
    """Sample for line hashes that would fill at least half a partition. Sampling error affects only performance."""
    n_partitions = get_shuffle_partitions(occurrences)
    sample = occurrences.sample(
        min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(occurrences.count(), 1)),
        seed=0,
    )
    skewed_keys = (
        sample.groupBy("high")
        .count()
        .filter(2 * col("count") >= _SAMPLES_PER_PARTITION)
    )
    return [row.high for row in skewed_keys.collect()]


def _rank_occurrences(occurrences: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Add the document ``rank`` and document count (``holders``) per line. The windows reuse the range sort."""
    rows = occurrences.withColumn("doc_id", col("key.doc_id"))
    sorted_rows = rows.repartitionByRange(*partition_keys).sortWithinPartitions(
        *partition_keys, desc("doc_id"), "position"
    )
    ranked = sorted_rows.withColumn(
        "rank",
        dense_rank().over(Window.partitionBy(*partition_keys).orderBy(desc("doc_id"))),
    )
    return ranked.withColumn(
        "holders", F.max("rank").over(Window.partitionBy(*partition_keys))
    )


def _every_other(values: Column, parity: int) -> Column:
    return F.filter(values, lambda _, index: index % 2 == parity)
