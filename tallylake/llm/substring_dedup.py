"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows are unique, and grouping all of them would cost several times the corpus size. Instead, documents
are partitioned into buckets of bounded size, and the window hash range into the same number of shards:

1. Each bucket sends each shard a partial sparse count-min sketch, at four bytes per window. The shard merges these
   and flags the windows it estimates to be repeated. The sketch never undercounts, so there are no false negatives.
2. Each bucket sends only those candidates, with their full fingerprints. The shard groups them exactly and flags the
   ones that occur in an earlier document in another bucket.
3. Each bucket removes the repeated windows from every document except the first that contains them.

The sketch scales with the corpus and is never collected in one place. Windows are deduplicated within each bucket
before the shuffle, so even a passage in a third of all documents adds at most one entry per bucket to its shard.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallylake.llm.batches import (
    to_list_array,
    bounds,
    count_by_run,
    window_coverage_mask,
    flat,
    reduce_windows,
    list_lengths,
    mix,
    split_words,
    window_starts,
)
from tallylake.llm.documents import (
    doc_id,
    estimate_group_count,
    get_shuffle_partitions,
    text,
)

_SKETCH_PARTS_SCHEMA = "shard int, bucket int, entries array<int>"
_ESTIMATES_SCHEMA = "shard int, bucket int, repeated binary"
_CANDIDATES_SCHEMA = (
    f"{_ESTIMATES_SCHEMA}, high array<long>, low array<long>, first_doc array<long>"
)
_DUPLICATE_FLAGS_SCHEMA = f"{_ESTIMATES_SCHEMA}, held_earlier binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"

_MAX_DOC_ID = np.iinfo(np.int64).max
_COUNTERS_PER_ENTRY = 3
_HASH_BLOCK = 4096


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, depth: int = 4, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words`` (before removal),
    ``n_removed``, and the ``removed`` spans as half-open ``[start, stop)`` word ranges. Windows are matched on the
    original input by 128-bit fingerprint. ``depth`` is the number of rows in the sketch; neither it nor
    ``bucket_bytes`` affects the result.

    Null and empty texts have no words, and texts shorter than a window keep all of theirs. Repeats within a document
    or across rows with the same id are kept. Null ids sort last. A text larger than a bucket is still read in full.
    Other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or depth < 1:
        raise ValueError("width and depth must be at least 1")
    num_partitions = get_shuffle_partitions(docs)
    shards = (
        math.ceil(estimate_group_count(docs, bucket_bytes) / num_partitions)
        * num_partitions
    )
    bucket = pmod(xxhash64("doc_id", "text"), lit(shards)).cast("int")

    def group_by_id(id_col: str, rows: DataFrame) -> GroupedData:
        """Assign groups to partitions round-robin. Unlike hash partitioning, this gives each task the same number."""
        return rows.repartitionById(num_partitions, col(id_col)).groupBy(id_col)

    def group_docs() -> GroupedData:
        """Group documents by bucket. The plan is identical on every call, so all three passes reuse one shuffle."""
        return group_by_id(
            "bucket", docs.select(doc_id(), text()).withColumn("bucket", bucket)
        )

    sketch_parts = group_docs().applyInArrow(
        lambda rows: _WindowBucket(rows, width, shards).sketch_parts(),
        _SKETCH_PARTS_SCHEMA,
    )
    estimates = group_by_id("shard", sketch_parts).applyInArrow(
        lambda rows: _estimate_repeats(rows, depth), _ESTIMATES_SCHEMA
    )
    second_pass = group_docs().cogroup(group_by_id("bucket", estimates))
    candidates = second_pass.applyInArrow(
        lambda rows, flags: _WindowBucket(rows, width, shards).candidates(flags),
        _CANDIDATES_SCHEMA,
    )
    duplicate_flags = group_by_id("shard", candidates).applyInArrow(
        _find_earlier_occurrences, _DUPLICATE_FLAGS_SCHEMA
    )
    third_pass = group_docs().cogroup(group_by_id("bucket", duplicate_flags))
    return third_pass.applyInArrow(
        lambda rows, flags: _WindowBucket(rows, width, shards).cut(flags),
        _RESULT_SCHEMA,
    )


class _WindowBucket:
    """A bucket's distinct windows, sorted by fingerprint and therefore by shard.

    The order is deterministic across passes and retries, so a shard only needs to return one bit per window.
    """

    def __init__(self, rows: pa.Table, width: int, shards: int):
        self.rows, self.width = rows, width
        self.words, self.counts = split_words(rows["text"])
        starts = window_starts(self.counts, width)
        high, low = (half[starts] for half in _hash_windows(self.words, width))
        order, self.edges = _group_fingerprints(high, low)
        self.high, self.low = high[order[self.edges[:-1]]], low[order[self.edges[:-1]]]
        self.starts = starts[order]
        self.holders = np.repeat(
            rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), self.counts
        )[self.starts]
        self.first_doc = np.minimum.reduceat(self.holders, self.edges[:-1])

        shard_ids = (
            (self.high >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        ).astype(np.int32)
        self.shard_edges = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
        self.shards = shard_ids[self.shard_edges[:-1]]

    def sketch_parts(self) -> pa.Table:
        """Build this bucket's partial sketch for each shard.

        Each entry packs a 31-bit hash, which selects a counter in each sketch row, and a flag for a count of two or more.
        """
        in_multiple_docs = (
            np.maximum.reduceat(self.holders, self.edges[:-1]) > self.first_doc
        )
        entries = to_list_array(
            (self.low.astype(np.int32) & ~1) | in_multiple_docs, self.shard_edges
        )
        bucket = pa.repeat(self.rows["bucket"][0], len(entries))
        return pa.table({"shard": self.shards, "bucket": bucket, "entries": entries})

    def candidates(self, estimates: pa.Table) -> pa.Table:
        result = estimates.sort_by("shard")
        candidate_indices = np.flatnonzero(self._flags(result["repeated"]))
        offsets = np.searchsorted(candidate_indices, self.shard_edges)
        for name, values in {
            "high": self.high,
            "low": self.low,
            "first_doc": self.first_doc,
        }.items():
            result = result.append_column(
                name, to_list_array(values[candidate_indices].view(np.int64), offsets)
            )
        return result

    def cut(self, duplicate_flags: pa.Table) -> pa.Table:
        duplicate_flags = duplicate_flags.sort_by("shard")
        occurrences = np.diff(self.edges)
        first_doc = np.where(
            self._flags(duplicate_flags["repeated"]), self.first_doc, _MAX_DOC_ID
        )
        is_duplicate = np.repeat(
            self._flags(duplicate_flags["held_earlier"]), occurrences
        )
        is_duplicate |= self.holders > np.repeat(first_doc, occurrences)
        removal_mask = window_coverage_mask(
            self.starts[is_duplicate], self.width, len(self.words)
        )
        n_removed = count_by_run(removal_mask, self.counts)
        remaining_words = to_list_array(
            self.words.filter(pa.array(~removal_mask)), bounds(self.counts - n_removed)
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": pc.binary_join(remaining_words, " "),
                "n_words": self.counts,
                "n_removed": n_removed,
                "removed": _mask_to_spans(removal_mask, self.counts),
            }
        )

    def _flags(self, bitmaps: pa.ChunkedArray) -> np.ndarray:
        """Unpack the per-shard bitmaps, given in shard order, into one flag per window."""
        flags = np.zeros(len(self.high), bool)
        for bitmap, (start, stop) in zip(
            bitmaps.to_pylist(), pairwise(self.shard_edges), strict=True
        ):
            flags[start:stop] = _unpack_bits(bitmap)[: stop - start]
        return flags


def _estimate_repeats(sketch_parts: pa.Table, depth: int) -> pa.Table:
    """Merge one shard's sketch row by row and return per-bucket bitmaps of windows whose minimum counter exceeds 1."""
    entries = flat(sketch_parts["entries"]).view(np.uint32)
    hashes, counts = entries >> 1, (entries & 1) + 1
    index_bits = min((_COUNTERS_PER_ENTRY * len(entries)).bit_length(), 31)
    repeated = np.ones(len(entries), bool)
    for multiplier in (
        np.random.default_rng(0).integers(1 << 32, size=depth, dtype=np.uint32) | 1
    ):
        counters = np.zeros(1 << index_bits, np.uint32)
        indices = (hashes * multiplier >> (32 - index_bits)).astype(np.int64)
        np.add.at(counters, indices, counts)
        repeated &= (counters > 1)[indices]
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(
            repeated, bounds(list_lengths(sketch_parts["entries"]))[1:-1]
        )
    ]
    return sketch_parts.select(["shard", "bucket"]).append_column(
        "repeated", pa.array(bitmaps)
    )


def _find_earlier_occurrences(candidates: pa.Table) -> pa.Table:
    """Group one shard's candidates and flag, per bucket, the windows found in an earlier document in another bucket."""
    order, offsets = _group_fingerprints(
        flat(candidates["high"]), flat(candidates["low"])
    )
    doc_ids = flat(candidates["first_doc"])[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )
    bitmaps = []
    flags_by_bucket = np.split(
        is_duplicate, bounds(list_lengths(candidates["high"]))[1:-1]
    )
    for bitmap, bucket_flags in zip(
        candidates["repeated"].to_pylist(), flags_by_bucket
    ):
        flags = _unpack_bits(bitmap)
        flags[np.flatnonzero(flags)] = bucket_flags
        bitmaps.append(np.packbits(flags).tobytes())
    return candidates.select(["shard", "bucket", "repeated"]).append_column(
        "held_earlier", pa.array(bitmaps)
    )


def _unpack_bits(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)


def _hash_windows(words: pa.Array, width: int) -> np.ndarray:
    """Return the high and low halves of each window's 128-bit hash, computed in blocks that fit the CPU cache."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
    word_ids = encoded.indices.to_numpy()
    halves = np.empty((2, max(len(words) - width + 1, 0)), np.uint64)
    for start in range(0, halves.shape[1], _HASH_BLOCK):
        block = hashes.take(word_ids[start : start + _HASH_BLOCK + width - 1], axis=0)
        halves[:, start : start + _HASH_BLOCK] = reduce_windows(block, width, mix).T
    return halves


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints and the boundaries of each run of equal values."""
    order = np.argsort(high)
    same_high = np.diff(high[order]) == 0
    same_low = np.diff(low[order]) == 0
    if (same_high & ~same_low).any():
        order = np.lexsort((low, high))
        same_low = np.diff(low[order]) == 0
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = ~(same_high & same_low)
    return order, np.flatnonzero(is_boundary)


def _mask_to_spans(removal_mask: np.ndarray, word_counts: np.ndarray) -> pa.ListArray:
    # Insert a False sentinel between documents so that no span crosses a document boundary.
    doc_offsets = bounds(word_counts)
    spans = np.flatnonzero(
        np.diff(np.insert(removal_mask, doc_offsets, False))
    ).reshape(-1, 2)
    padded_offsets = doc_offsets + np.arange(len(doc_offsets))
    span_offsets = np.searchsorted(spans[:, 0], padded_offsets)
    spans -= np.repeat(padded_offsets[:-1], np.diff(span_offsets))[:, None]
    return to_list_array(
        pa.StructArray.from_arrays([spans[:, 0], spans[:, 1]], ["start", "stop"]),
        span_offsets,
    )
