"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A seeded hash assigns documents to groups of bounded size, which shuffles the corpus and lets each group be packed
independently. A tournament tree over the bins' remaining capacity finds each piece's first fit in logarithmic time.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from tallylake.llm.documents import (
    doc_id,
    estimate_group_count,
    get_shuffle_partitions,
    text,
)
from tallylake.llm.encoding import Encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each text is tokenised in full, without added special tokens, and followed by ``end_id``. Only documents longer
    than ``capacity`` are split, into full sequences plus a remainder. Each piece has ``doc_id``, its ``start`` in the
    document, ``length``, the document's ``doc_tokens``, a ``sequence_id`` (unique, not consecutive), its ``offset`` in
    that sequence (pieces are contiguous), and ``token_ids`` as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` format, which is broadcast to the executors. See
    ``Encoder`` for ``by_word``.

    A null or empty text produces only ``end_id``. Every row is packed, even without an id; duplicate rows are assigned
    to groups independently. Pieces of equal length are ordered by the seeded hash. Other columns are ignored, and
    empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = Encoder(tokenizer_json, end_id, by_word).id_type
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        for rows, ids in Encoder(tokenizer_bc.value, end_id, by_word).encode(batches):
            yield rows.drop_columns("text").append_column(
                "copy", _number_duplicates(rows["draw"], hash_counts)
            ).append_column("ids", ids)

    row_hash = xxhash64(lit(seed), doc_id(), text()).alias("draw")
    texts = docs.select(doc_id(), row_hash, make_valid_utf8(text()).alias("text"))
    tokens = texts.mapInArrow(tokenize, "doc_id long, draw long, copy long, ids binary")
    tokens = tokens.select("doc_id", xxhash64("draw", "copy").alias("draw"), "ids")
    tokens = tokens.withColumn(
        "group", pmod("draw", lit(estimate_group_count(docs, group_bytes))).cast("int")
    )
    groups = tokens.repartitionById(get_shuffle_partitions(docs), col("group")).groupBy(
        "group"
    )
    return groups.applyInArrow(
        lambda group: _pack_group(group, id_dtype, capacity), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``length``, piece ``offsets`` and padded ``token_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already batches efficiently.
    """
    concatenated_ids = expr(
        "listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)"
    ).alias("token_ids")
    offsets = sort_array(collect_list("offset")).alias("offsets")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), offsets, concatenated_ids
    )
    padded = rpad(
        "token_ids",
        capacity * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array([pad_id], _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "token_ids", when(bit_count("length") > 1, padded).otherwise(col("token_ids"))
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item, in order, to the first bin that fits it and return the (bin index, offset) pairs.

    Each leaf of the tree holds a bin's remaining capacity, and each internal node holds the maximum of its children.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def _pack_group(group: pa.Table, id_dtype: np.dtype, capacity: int) -> pa.Table:
    group = group.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    documents = [np.frombuffer(ids, id_dtype) for ids in group["ids"].to_pylist()]
    pieces = [
        (row, start, ids[start : start + capacity])
        for row, ids in enumerate(documents)
        for start in range(0, len(ids), capacity)
    ]
    rows, starts, piece_tokens = zip(*sorted(pieces, key=lambda piece: -len(piece[2])))
    sizes = [len(ids) for ids in piece_tokens]
    bins, offsets = np.array(first_fit(sizes, capacity), np.int64).T
    return pa.table(
        {
            "doc_id": group["doc_id"].take(list(rows)),
            "start": list(starts),
            "length": sizes,
            "doc_tokens": [len(documents[row]) for row in rows],
            "sequence_id": (group["group"][0].as_py() << 32) + bins,
            "offset": offsets,
            "token_ids": [
                ids.astype(_TOKEN_ID_DTYPE).tobytes() for ids in piece_tokens
            ],
        }
    )


def _number_duplicates(row_hashes: pa.Array, hash_counts: Counter) -> pa.Array:
    """Number duplicate rows within a partition. They are interchangeable, so reordering on a task retry is safe."""
    occurrence_indices = []
    for row_hash in row_hashes.to_pylist():
        occurrence_indices.append(hash_counts[row_hash])
        hash_counts[row_hash] += 1
    return pa.array(occurrence_indices, pa.int64())
