"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed by a family of bit masks, constructed so that any two fingerprints within the Hamming radius
collide under at least one mask (Pagh, "Locality-sensitive hashing without false negatives", 2016). No match is
missed. To limit the work, identical fingerprints are deduplicated first, hot buckets are split with a second set of
masks, and each bucket emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallylake.llm.batches import (
    to_list_array,
    bounds,
    flat,
    list_lengths,
    parent_indices,
    split_words,
    split_text_batches,
)
from tallylake.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    text,
    unique_column_name,
)
from tallylake.operators.graph import connected_components
from tallylake.operators.skew import lookup
from tallylake.sources.scratch import materialize

_SEED = 42
_SLICE_BYTES = 1 << 20
_HASH_BLOCK = 4096
_FRONTIER_BLOCK = 32
_SAMPLES_PER_HOT_BUCKET = 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, hot_bucket_size: int = 4096
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are connected if they differ in at most ``radius`` bits; see ``compute_fingerprints`` and
    ``build_hamming_edges``. ``is_first`` marks each group's representative, and ``key`` joins back to the input row.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows get the same result, and
    sharing an id alone does not connect rows. A row with a null id becomes the representative, giving its group a null
    ``component_id``, only if all ids in the group are null. Other columns are ignored; empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        build_hamming_edges(distinct.select("fingerprint"), radius, hot_bucket_size)
    )

    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter(col("component").isNotNull() | (col("rows") > 1))
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    first_keys = duplicates.groupBy("component").agg(
        F.min("first")["key"].alias("first_key")
    )
    representatives = materialize(
        lookup(duplicates, first_keys, ["component"]).select("fingerprint", "first_key")
    )

    first_key = coalesce("first_key", "key")
    group_cols = [
        first_key["doc_id"].alias("component_id"),
        (first_key == col("key")).alias("is_first"),
    ]
    return lookup(fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", *group_cols, "key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    first_keys = (
        find_near_duplicate_groups(docs, shingle, radius)
        .filter("is_first")
        .select(col("key").alias(key_col))
    )
    # Matching the stored type exactly keeps the join output partitioned by key, so deduplication needs no extra shuffle.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(first_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.join(first_keys.hint("merge"), key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def compute_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``, whose bits are those set in over half the shingle hashes.

    A shingle is ``shingle`` consecutive words of the full text, ASCII-lowercased, joined by a space and hashed with
    XXH64 (seed 42). Every occurrence of a shingle counts. A text with fewer words forms a single shingle.
    """
    if shingle < 1:
        raise ValueError("a shingle must have at least one word")
    texts = docs.select(document_key(), text())
    return texts.mapInArrow(
        lambda batches: _simhash_batches(batches, shingle),
        f"{DOCUMENT_KEY_SCHEMA}, fingerprint long",
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed masks that all include ``fixed_mask``.

    For any ``radius`` free bits, at least one mask excludes them all. Each free bit is assigned a non-zero vector of
    ``radius + 1`` bits, and each such vector defines a mask: the bits whose vectors have an odd dot product with it.
    The vectors assigned to ``radius`` bits cannot span the space, so some vector is orthogonal to all of them. Each
    mask includes about half the free bits.
    """
    vectors = np.random.default_rng(0).permutation(np.arange(1, 2 << radius)).tolist()
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    masks = (
        fixed_mask
        | sum(
            ((vectors[i % len(vectors)] & vector).bit_count() & 1) << bit
            for i, bit in enumerate(free_bits)
        )
        for vector in sorted(vectors)
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def build_hamming_edges(
    fingerprints: DataFrame, radius: int = 4, hot_bucket_size: int = 4096
) -> DataFrame:
    """Build ``src``, ``dst`` edges that give the same connected components as all pairs within the Hamming radius.

    The input must be materialized and have distinct ``fingerprint`` values. Buckets of about ``hot_bucket_size``
    fingerprints or more are split by a second set of covering masks over their free bits. At radius 4 this leaves 16
    free bits, so no bucket can exceed 65,536 fingerprints. Hot buckets are detected by sampling, which affects only
    the execution plan.
    """
    if not 0 <= radius <= 8:
        raise ValueError(
            "the radius must lie between 0 and 8, since the number of masks doubles with each bit"
        )
    masks = build_covering_masks(radius)
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))

    def assign_buckets(df: DataFrame) -> DataFrame:
        hash_tables = posexplode(lit(np.array(masks, np.int64))).alias("table", "mask")
        return df.select("fingerprint", hash_tables).withColumn("bits", masked_bits)

    sample_step = max(hot_bucket_size // _SAMPLES_PER_HOT_BUCKET, 1)
    sample_counts = (
        assign_buckets(fingerprints.filter(xxhash64("fingerprint") % sample_step == 0))
        .groupBy("table", "bits")
        .count()
    )
    hot_buckets = materialize(
        sample_counts.filter(col("count") * sample_step >= hot_bucket_size)
    )
    refined_masks = from_json(
        lit(str([build_covering_masks(radius, mask) for mask in masks])),
        "array<array<long>>",
    )
    bucket_masks = when(col("count").isNull(), array("mask")).otherwise(
        refined_masks[col("table")]
    )
    entries = lookup(assign_buckets(fingerprints), hot_buckets, ["table", "bits"])
    entries = entries.select(
        "fingerprint", explode(bucket_masks).alias("mask")
    ).withColumn("bits", masked_bits)

    # Repartition before aggregating to avoid shuffling the arrays, nearly all of which have a single element.
    members = collect_set("fingerprint").alias("members")
    buckets = (
        entries.repartition("mask", "bits")
        .groupBy("mask", "bits")
        .agg(members)
        .filter(size("members") > 1)
    )
    return buckets.select("members").mapInArrow(
        lambda batches: _build_bucket_edges(batches, radius), "src long, dst long"
    )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. Shingles are sliced from one buffer of all words."""
    words, n_words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    word_indices = np.arange(counts.sum()) + np.repeat(
        bounds(n_words - counts)[:-1], counts
    )
    offsets = bounds(pc.binary_length(words).to_numpy() + 1)
    starts = offsets[word_indices]
    stops = offsets[word_indices + np.repeat(np.minimum(n_words, width), counts)] - 1
    buffer = pc.binary_join(
        to_list_array(words.cast(pa.binary()), np.array([0, len(words)])), b" "
    )[0].as_py()
    hashes = np.empty(len(word_indices), "<u8")
    for block in (
        slice(i, i + _HASH_BLOCK) for i in range(0, len(word_indices), _HASH_BLOCK)
    ):
        shingles = [
            buffer[start:stop]
            for start, stop in zip(starts[block].tolist(), stops[block].tolist())
        ]
        hashes[block] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
            np.uint64,
            len(shingles),
        )
    return hashes, counts


def _simhash_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    for batch in split_text_batches(batches, _SLICE_BYTES, row_bytes=1024):
        hashes, counts = _shingle_hashes(batch["text"], width)
        bin_offsets = parent_indices(counts) * 256
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": majority_bits.view("<i8").ravel()}
        )


def _build_bucket_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = np.split(
            flat(batch["members"]).view(np.uint64),
            bounds(list_lengths(batch["members"]))[1:-1],
        )
        edges = [
            pairs
            for members in buckets
            for pairs in _spanning_forest(np.sort(members), radius)
        ]
        if edges:
            yield pa.record_batch(
                list(np.hstack(edges).view(np.int64)), names=["src", "dst"]
            )


def _spanning_forest(unvisited: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield spanning forest edges using BFS. Each fingerprint is visited once, so dense clusters finish quickly."""
    frontier = unvisited[:0]
    while len(unvisited):
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
        block = frontier[:_FRONTIER_BLOCK]
        frontier = frontier[_FRONTIER_BLOCK:]
        within_radius = np.bitwise_count(unvisited[:, None] ^ block) <= radius
        is_neighbor = within_radius.any(axis=1)
        if is_neighbor.any():
            yield np.stack(
                [
                    block[within_radius[is_neighbor].argmax(axis=1)],
                    unvisited[is_neighbor],
                ]
            )
            frontier = np.concatenate([frontier, unvisited[is_neighbor]])
            unvisited = unvisited[~is_neighbor]
