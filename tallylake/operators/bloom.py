"""A blocked Bloom filter, stored as a table with one row per block.

Each key sets one bit in every word of a single block, so the filter can be built with an aggregation and probed with
a join. Unlike Spark's built-in Bloom filter, it does not have to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallylake.schemas import BIGINT, schema

BLOOM_FILTER_SCHEMA = schema(blocks=BIGINT, block=BIGINT, words=ArrayType(BIGINT))

# Eight 64-bit words per 40 keys gives about 13 bits per key and a 0.3% false positive rate.
_BLOCK_WORDS, _KEYS_PER_BLOCK = 8, 40

# In-memory size of one block's row.
BLOCK_BYTES = 112


def compute_block_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BLOCK + 1


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    words = array(*(bit_or(_word_bit_mask(keys, i)) for i in range(_BLOCK_WORDS)))
    block_count_col = lit(block_count).cast("bigint")
    return df.groupBy(_block(keys, block_count).alias("block")).agg(
        block_count_col.alias("blocks"), words.alias("words")
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], block_count: int, bloom_filter: DataFrame
) -> DataFrame:
    """Add a ``maybeSeen`` column. False means the key was definitely not added to ``bloom_filter``."""
    bits_set = [
        col("words")[i].bitwiseAND(_word_bit_mask(keys, i)) != 0
        for i in range(_BLOCK_WORDS)
    ]
    return (
        df.withColumn("block", _block(keys, block_count))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, coalesce(least(*bits_set), lit(False)).alias("maybeSeen"))
    )


def _block(keys: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(block_count))


def _word_bit_mask(keys: Sequence[str], word_index: int) -> Column:
    position = (
        shiftright(xxhash64(lit("bits"), *keys), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), position)
