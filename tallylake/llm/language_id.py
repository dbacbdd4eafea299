"""Language identification using string kernels.

The similarity of two texts is the number of character n-grams they share, across all lengths up to a maximum (the
blended-spectrum presence kernel), normalized so that self-similarity is 1. A small set of landmark texts defines a
Nyström approximation of that kernel, on which a one-vs-rest ridge regression is fitted for each language.
"""

import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from tallylake.llm.batches import split_text_batches
from tallylake.llm.documents import doc_id, text
from tallylake.llm.shipping import SelfContainedBroadcast
from tallylake.sources.scratch import materialize

UNDETERMINED = "und"

# N-grams are hashed into 2**_SLOT_BITS slots, which bounds the model size regardless of the input.
_SLOT_BITS = 20
_SPACE = ord(" ")
_SLICE_BYTES, _SLICE_ROWS = 1 << 17, 64
_COLUMN_BLOCK = 1 << 15


@dataclass(frozen=True)
class NgramHasher:
    """Converts texts to sets of hashed n-grams, ignoring case and collapsing word separators into a single space."""

    longest: int
    alphabet: np.ndarray

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, n-gram slot) pairs as two parallel arrays."""
        code_points = self.alphabet[
            np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
        ]
        row_keys = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _SLOT_BITS,
            [len(text) + 2 for text in texts],
        )
        keep_mask = np.ones(len(code_points), bool)
        keep_mask[1:] = (
            (code_points[1:] != _SPACE)
            | (code_points[:-1] != _SPACE)
            | (row_keys[1:] != row_keys[:-1])
        )
        code_points = code_points[keep_mask]
        row_keys = row_keys[keep_mask]

        hashes = np.zeros(len(code_points) + 1, np.uint32)
        pairs = []
        for offset in range(self.longest):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA6B)
            pairs.append(
                (row_keys[offset:] | hashes >> (32 - _SLOT_BITS))[
                    row_keys[: len(hashes)] == row_keys[offset:]
                ]
            )
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        return pairs >> _SLOT_BITS, pairs & ((1 << _SLOT_BITS) - 1)

    def product(
        self,
        texts: list[str],
        lookup: np.ndarray,
        get_rows: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix.

        ``lookup`` maps each slot to a matrix row, or to the all-zero row 0, and ``get_rows`` fetches rows by index.
        Only the rows that these texts use are multiplied, one block at a time.
        """
        text_indices, slots = self.present(texts)
        row_indices = lookup[slots]
        is_used = np.zeros(row_indices.max() + 1, bool)
        is_used[row_indices] = True
        used_rows = np.flatnonzero(is_used)
        presence = np.zeros((len(texts), len(used_rows)), bool)
        presence[text_indices, (np.cumsum(is_used) - 1)[row_indices]] = True
        blocks = (
            slice(start, start + _COLUMN_BLOCK)
            for start in range(0, len(used_rows), _COLUMN_BLOCK)
        )
        total = sum(
            presence[:, block].astype(np.float32) @ get_rows(used_rows[block])
            for block in blocks
        )
        return total / np.sqrt(np.bincount(text_indices))[:, None]


@dataclass(frozen=True)
class LanguageClassifier:
    """Fitted model with one weight per n-gram and language: the landmark presence vectors times their coefficients."""

    languages: list[str]
    spectrum: NgramHasher
    lookup: np.ndarray
    weights: np.ndarray


def fit_language_classifier(
    labelled_df: DataFrame,
    max_ngram_length: int = 4,
    num_landmarks: int = 256,
    texts_per_language: int = 2000,
    ridge_penalty: float = 1e-3,
    seed: int = 0,
) -> LanguageClassifier:
    """Fit a classifier on the ``text`` and ``lang`` columns.

    Training uses a seeded sample of about ``texts_per_language`` distinct, untruncated texts per language.
    ``num_landmarks`` is split evenly across languages, with at least one each. Rows with a null language or no letters
    are dropped, and the rest are deduplicated. If no rows remain, the classifier has no languages.
    """
    hasher = NgramHasher(max_ngram_length, _build_normalization_table())
    valid_df = labelled_df.select(
        _valid_text(), col("lang").cast("string").alias("lang")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & _has_letter()).withColumn(
        "draw", xxhash64(lit(seed), "text")
    )
    distinct_counts = dict(
        valid_df.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    languages = sorted(distinct_counts)
    if not languages:
        return LanguageClassifier(
            [],
            hasher,
            np.zeros(1 << _SLOT_BITS, np.int32),
            np.zeros((1, 1), np.float32),
        )
    text_count = map_from_arrays(
        lit(languages), lit([distinct_counts[lang] for lang in languages])
    )[col("lang")]
    sample_df = materialize(
        valid_df.filter(pmod("draw", text_count) < texts_per_language).distinct()
    )

    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    landmarks_df = sample_df.select("lang", "draw", rank.alias("place"))
    landmarks_df = landmarks_df.filter(
        col("place") <= max(num_landmarks // len(languages), 1)
    )
    is_landmark = col("draw").isin([row.draw for row in landmarks_df.collect()])
    lookup, bitsets, norms = _build_landmark_bitsets(
        sample_df.filter(is_landmark), hasher
    )

    def get_landmark_rows(indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(bitsets[indices], axis=1, count=len(norms)) / norms

    def accumulate_normal_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(norms), len(norms) + len(languages)))
        for batch in _split_batches(batches):
            kernel = hasher.product(
                batch["text"].to_pylist(), lookup, get_landmark_rows
            )
            one_hot_labels = batch["lang"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            sums += kernel.T @ np.hstack([kernel, one_hot_labels])
        if sums.any():
            yield pa.record_batch(
                {"landmark": np.arange(len(sums)), "sums": list(sums)}
            )

    partials_df = sample_df.coalesce(
        sample_df.sparkSession.sparkContext.defaultParallelism
    )
    partials_df = partials_df.mapInArrow(
        accumulate_normal_equations, "landmark long, sums array<double>"
    )
    entries = partials_df.select("landmark", posexplode("sums")).groupBy(
        "landmark", "pos"
    )
    entries = entries.agg(F.sum("col").alias("total")).toArrow()
    sums = np.zeros((len(norms), len(norms) + len(languages)))
    sums[entries["landmark"].to_numpy(), entries["pos"].to_numpy()] = entries[
        "total"
    ].to_numpy()

    blocks = [
        slice(start, start + _COLUMN_BLOCK)
        for start in range(0, len(bitsets), _COLUMN_BLOCK)
    ]
    landmark_kernel = sum(rows.T @ rows for rows in map(get_landmark_rows, blocks))
    gram_matrix, rhs = np.hsplit(sums, [len(norms)])
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge_penalty * landmark_kernel, rhs, rcond=1e-10
    )[0].astype(np.float32)
    weights = np.vstack([get_landmark_rows(block) @ coefficients for block in blocks])
    return LanguageClassifier(languages, hasher, lookup, weights)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Predict each row's language from its full text, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    The score is the highest regression output; each regression targets 1 for its language and 0 for the rest. Ties go
    to the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the classifier has no languages. Rows are classified independently of their ids and other columns, without a
    shuffle. The broadcast model has at most about a million weights per language.
    """
    broadcast_model = SelfContainedBroadcast(docs.sparkSession, classifier)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.load()
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in _split_batches(batches):
            raw_scores = model.spectrum.product(
                batch["text"].to_pylist(),
                model.lookup,
                lambda indices: model.weights[indices],
            )
            has_letter = batch["readable"].to_numpy(zero_copy_only=False)
            label_indices = np.where(
                has_letter, raw_scores.argmax(axis=1), len(model.languages)
            )
            score = raw_scores.max(axis=1).clip(0, 1) * has_letter
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": score,
                }
            )

    texts_df = docs.select(doc_id(), _valid_text()).withColumn(
        "readable", _has_letter()
    )
    return texts_df.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _build_landmark_bitsets(
    landmarks_df: DataFrame, hasher: NgramHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slot-to-row lookup, each row's bitset of landmarks containing its n-gram, and the landmark norms."""

    def compute_slot_bitsets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            presence = np.zeros((len(batch), 1 << _SLOT_BITS), bool)
            presence[hasher.present(batch["text"].to_pylist())] = True
            yield pa.record_batch(
                {
                    "slots": [
                        zlib.compress(bits, 1) for bits in np.packbits(presence, axis=1)
                    ]
                }
            )

    packed = sorted(
        {
            bytes(row.slots)
            for row in landmarks_df.mapInArrow(
                compute_slot_bitsets, "slots binary"
            ).collect()
        }
    )
    bitsets = np.zeros((1 << _SLOT_BITS, -(-len(packed) // 8)), np.uint8)
    norms = np.zeros(len(packed), np.float32)
    for landmark_index, bits in enumerate(packed):
        slots = np.flatnonzero(
            np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8)).view(bool)
        )
        bitsets[slots, landmark_index // 8] |= 0x80 >> landmark_index % 8
        norms[landmark_index] = np.sqrt(len(slots))
    is_used = bitsets.any(axis=1)
    return (
        (np.cumsum(is_used) * is_used).astype(np.int32),
        np.insert(bitsets[is_used], 0, 0, axis=0),
        norms,
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return split_text_batches(
        batches, _SLICE_BYTES, row_bytes=_SLICE_BYTES // _SLICE_ROWS
    )


def _valid_text() -> Column:
    return make_valid_utf8(text()).alias("text")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point table that lowercases letters and combining marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)
