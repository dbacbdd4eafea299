"""Semi and anti joins between a batch and a potentially much larger stored table that avoid shuffling the table.

The keys of a small batch are broadcast. A larger batch is broadcast as a Bloom filter, which is about 20 times
smaller, and only the stored rows that pass it are shuffled. Beyond that, both sides are shuffled. The batch is read
more than once, so it should be materialized or cached, and the stored table must have no skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallylake.operators.bloom import (
    BLOCK_BYTES,
    compute_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from tallylake.operators.sizing import (
    broadcast_bytes,
    estimate_size_bytes,
    fits_broadcast,
    is_small,
)

# Bloom filtering is only worthwhile if it removes most of the stored rows.
_MIN_SIZE_RATIO = 4


def semi_join_stored(
    stored_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored_df`` whose join keys occur in ``batch_df``."""
    batch_keys_df = batch_df.select(*join_keys)
    if not is_small(stored_df) and fits_broadcast(batch_keys_df):
        return stored_df.join(broadcast(batch_keys_df), list(join_keys), "left_semi")
    return _prefilter_by_keys(stored_df, batch_keys_df).join(
        batch_keys_df.distinct(), list(join_keys), "left_semi"
    )


def anti_join_stored(
    batch_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose join keys are not in ``stored_df``. Keys must be unique on both sides.

    An anti join can only broadcast its right side, which is the large one here. For a small batch, the stored keys
    are therefore first semi-joined to the batch keys, which guarantees that they are small enough to broadcast too.
    """
    batch_keys_df = batch_df.select(*join_keys)
    stored_keys_df = stored_df.select(*join_keys)
    if not is_small(stored_keys_df) and fits_broadcast(batch_keys_df):
        stored_keys_df = broadcast(
            stored_keys_df.join(broadcast(batch_keys_df), list(join_keys), "left_semi")
        )
    else:
        stored_keys_df = _prefilter_by_keys(stored_keys_df, batch_keys_df)
    return batch_df.join(stored_keys_df, list(join_keys), "left_anti")


def _prefilter_by_keys(stored_df: DataFrame, batch_keys_df: DataFrame) -> DataFrame:
    """Prefilter stored rows with a Bloom filter of the batch keys when worthwhile. Non-matching rows may remain."""
    if is_small(stored_df) or estimate_size_bytes(
        stored_df
    ) < _MIN_SIZE_RATIO * estimate_size_bytes(batch_keys_df):
        return stored_df
    join_keys = batch_keys_df.columns
    num_blocks = compute_block_count(batch_keys_df.count())
    if num_blocks * BLOCK_BYTES > broadcast_bytes(stored_df.sparkSession):
        return stored_df
    bloom_df = broadcast(build_bloom_filter(batch_keys_df, join_keys, num_blocks))
    return (
        probe_bloom_filter(stored_df, join_keys, num_blocks, bloom_df)
        .filter(col("maybeSeen"))
        .drop("maybeSeen")
    )
