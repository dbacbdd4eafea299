"""Arrow and numpy helpers for executor-side code. Words from multiple texts are stored in one flat array."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices whose ``row_sizes``, excluding each slice's first row, sum to less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes, dtype=np.int64) // limit, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``limit`` bytes of ``text`` to bound memory usage. Individual texts are never split."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy() + row_bytes, limit
        )


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flat(lists: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_by_run(mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each consecutive run, given the run lengths."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds(counts)))


def split_words(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_lengths(word_lists)


def window_starts(counts: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` words that fits within a single text."""
    ends = np.repeat(bounds(counts)[1:], counts)
    return np.flatnonzero(np.arange(width, len(ends) + width) <= ends)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` to one value by combining windows of doubling size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_coverage_mask(starts: np.ndarray, width: int, num_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any window that begins at one of ``starts``."""
    start_mask = np.zeros(num_words + width - 1, bool)
    start_mask[starts + width - 1] = True
    return reduce_windows(start_mask, width, np.logical_or)


def mix(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two unsigned 64-bit values into a 64-bit hash using the SplitMix64 constants."""
    state = left * np.uint64(0x9E3779B97F4A7C15) + right
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state ^ (state >> np.uint64(31))
