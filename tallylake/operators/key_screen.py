"""Bloom filter pre-filtering, to avoid shuffling rows that a join or deduplication cannot affect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tallylake.operators.bloom import (
    BLOCK_BYTES,
    compute_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from tallylake.operators.sizing import broadcast_bytes
from tallylake.session import cached
from tallylake.sources.scratch import materialize

_HASH_COLUMN = "keyHash"


class KeyBloomFilter:
    """A broadcast Bloom filter of the ``keys`` that occur in at least ``min_rows`` rows.

    Its size is capped at the broadcast limit. With too many keys for that size, the false positive rate rises.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], min_rows: int = 1):
        self._keys = list(keys)
        key_counts = rows.groupBy(xxhash64(*keys).alias(_HASH_COLUMN)).count()
        with cached(
            key_counts.filter(col("count") >= min_rows).select(_HASH_COLUMN)
        ) as hashes:
            self._blocks = min(
                compute_block_count(hashes.count()),
                max(broadcast_bytes(rows.sparkSession) // BLOCK_BYTES, 1),
            )
            self._summary = broadcast(
                materialize(build_bloom_filter(hashes, [_HASH_COLUMN], self._blocks))
            )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Rows with the same key stay together."""
        # Use positional names to avoid collisions with the Bloom filter's own columns.
        temp_names = [f"_{index}" for index in range(len(rows.columns))]
        hashed = rows.select("*", xxhash64(*self._keys)).toDF(*temp_names, _HASH_COLUMN)
        probed = probe_bloom_filter(hashed, [_HASH_COLUMN], self._blocks, self._summary)
        may_match = col("maybeSeen")
        candidates, non_matches = (
            probed.filter(condition).select(*temp_names).toDF(*rows.columns)
            for condition in (may_match, ~may_match)
        )
        return candidates, non_matches
