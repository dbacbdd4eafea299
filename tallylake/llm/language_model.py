"""Score texts with a hashed maximum-entropy language model.

The model uses a class-based hierarchical softmax (Goodman, "Classes for fast maximum entropy training", 2001). Training
words are ranked by count and recursively bisected by frequency into a binary tree with one word per leaf. A token's
probability is the product of the branch probabilities along its path. Each node is a binary softmax over the weights of
the context's n-gram and skip-gram features, hashed by feature and class, plus a log prior from the training frequencies.

Out-of-vocabulary (OOV) words share one extra leaf with a count of 1. The vocabulary grows with the corpus, so it stays
in a Spark table; only the weights, the distinct counts and a bounded word list are broadcast.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

from tallylake.llm.batches import (
    to_list_array,
    bounds,
    count_by_run,
    flat,
    list_lengths,
    mix,
    parent_indices,
    split_batch,
    split_words,
    split_text_batches,
    to_contiguous_array,
)
from tallylake.llm.documents import doc_id, text
from tallylake.llm.shipping import SelfContainedBroadcast
from tallylake.session import with_defaults
from tallylake.sources.scratch import Snapshot, materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

# Feature templates, as backward offsets of their context words: a bigram, a trigram and two skip bigrams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

_SLICE_BYTES = 4 << 20
_SLICES_PER_COUNT = 6
_SLICES_PER_LOOKUP = 6
_SLICE_TOKENS = 1 << 18
# Scoring holds one weight table instead of three, leaving memory to amortise path computation over larger batches.
_SCORED_TOKENS = 1 << 20
_BATCH_TOKENS = 4000
_TOKENS_PER_TABLE = 2000
_TOKENS_PER_TRAINER = 2_000_000
_WEIGHT_SLICES = 128
_CHANGES_PER_MEAN = 256
_COMPACT_FILES = {"spark.sql.parquet.compression.codec": "zstd"}
# AQE replaces a sort-merge join with a shuffled hash join only if every partition of one side is within this size.
_HASH_JOINS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}
# A feature's 15 weights for a subtree of this depth are contiguous, so one memory fetch loads them all.
_LEVELS_PER_BLOCK = 4
# Number of blocks fetched from memory together, sized to fit in the L1 cache.
_BLOCKS_PER_FETCH = 256
# AdaGrad accumulators start as if after one 50/50 prediction, so that a small first error gives a small update.
_GUESS_ERROR = 0.5


@dataclass(frozen=True)
class ModelSizeConfig:
    """Size limits for the broadcast data.

    The ``listed_words`` most frequent words are broadcast for map-side lookup, except those over ``listed_bytes``. All
    others are resolved by a join, with the same result. The weight table grows with the corpus up to ``max_slots``
    (32 MiB by default).
    """

    listed_words: int = 1 << 18
    listed_bytes: int = 64
    max_slots: int = 1 << 23

    def slots(self, tokens: int, types: int) -> int:
        """Return a power-of-two table size that fits a weight per token, feature and level, capped at ``max_slots``."""
        required_slots = tokens * len(TEMPLATES) * types.bit_length()
        return 1 << min(required_slots.bit_length(), self.max_slots.bit_length() - 1)


class WordClassHierarchy:
    """Binary tree of word classes, each a range of ranks, derived from a histogram of descending word counts."""

    def __init__(self, counts: np.ndarray, words: np.ndarray):
        self.counts = np.append(counts, 1)
        self.first_ranks = bounds(words)
        self.masses = bounds(counts * words)
        self.unseen = int(self.first_ranks[-1])

    def count_of(self, ranks: np.ndarray) -> np.ndarray:
        return self.counts[self.first_ranks.searchsorted(ranks, "right") - 1]

    def halve(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the split rank of each class ``[low, high)`` and the prior log odds of its right child."""
        low_mass = self._mass_before(low)
        high_mass = self._mass_before(high)
        target_mass = (low_mass + high_mass) // 2
        run = self.masses.searchsorted(target_mass, "right") - 1
        count = self.counts[run]
        first_rank = self.first_ranks[run]
        mass = self.masses[run]
        split_rank = (first_rank + (target_mass - mass + count // 2) // count).clip(
            low + 1, high - 1
        )
        split_mass = mass + (split_rank - first_rank) * count
        return split_rank, np.log(
            (high_mass - split_mass) / (split_mass - low_mass)
        ).astype(np.float32)

    def _mass_before(self, ranks: np.ndarray) -> np.ndarray:
        run = self.first_ranks.searchsorted(ranks, "right") - 1
        return self.masses[run] + (ranks - self.first_ranks[run]) * self.counts[run]


@dataclass(frozen=True)
class Lexicon:
    """``vocabulary`` holds the ``count`` and ``rank`` of every ``word``. ``listed`` holds the top words by rank."""

    vocabulary: DataFrame
    listed: pa.Array
    classes: WordClassHierarchy


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``tokens`` is the training token count and ``types`` is the vocabulary size."""

    tokens: int
    types: int
    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    size_config: ModelSizeConfig = ModelSizeConfig(),
    steps: int = 4,
    rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train on every token of ``text``, in one epoch of ``steps`` synchronised updates.

    Tokens are the words, with A-Z lower-cased, plus one end token per text; a null or empty text has only the end
    token. In each step the tasks run stochastic gradient descent from the same weights on their partition of that
    step's documents, and Spark averages the weight deltas. Duplicate rows count each time. Empty input gives a model
    in which every token is out of vocabulary.
    """
    lexicon = _build_lexicon(docs, size_config)
    encoded = _encode_documents(
        docs, lexicon, _assign_training_step(steps, seed).alias("step")
    )
    model = _train(encoded.rows, lexicon, size_config, steps, rate, seed)
    encoded.release()
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

    ``score`` is the model's log probability for the whole text. ``base_score`` is a unigram baseline with add-one
    smoothing, for measuring the gain from context. A null or empty text is one end token. Rows are scored
    independently, regardless of their ids and other columns. Empty input gives an empty result.
    """
    return _score_encoded_documents(
        _encode_documents(docs, model.lexicon, doc_id()), model
    )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    size_config: ModelSizeConfig = ModelSizeConfig(),
    steps: int = 4,
    rate: float = 0.1,
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``is_training`` and score all rows, encoding the documents only once."""
    lexicon = _build_lexicon(docs.filter(is_training), size_config)
    encoded = _encode_documents(
        docs,
        lexicon,
        doc_id(),
        when(is_training, _assign_training_step(steps, seed)).alias("step"),
    )
    model = _train(encoded.rows, lexicon, size_config, steps, rate, seed)
    return model, _score_encoded_documents(encoded, model)


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the Arrow batch size. Spark allows 64 MiB by default, and the JVM and Python each hold several copies."""
    return with_defaults(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES * 3 // 4)},
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenised = (
        split_words(pc.ascii_lower(rows["text"]))
        for rows in split_text_batches(batches, _SLICE_BYTES)
    )
    while chunks := list(islice(tokenised, _SLICES_PER_COUNT)):
        word_counts = pa.chunked_array([words for words, _ in chunks]).value_counts()
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])
        yield pa.record_batch(
            {"word": [END], "count": [sum(len(n_words) for _, n_words in chunks)]}
        )


def _build_lexicon(docs: DataFrame, size_config: ModelSizeConfig) -> Lexicon:
    partial_counts = docs.select(text()).mapInArrow(
        _count_words, "word string, count long"
    )
    sorted_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
    )
    index_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    with _limit_arrow_batch_size(docs.sparkSession):
        indexed = materialize(sorted_counts.withColumns(index_columns))
    # Safe to collect: N tokens have under sqrt(2N) distinct counts, and each partition splits at most one run.
    runs = indexed.groupBy("part", "count").agg(
        F.min("place").alias("first"), F.count("*").alias("words")
    )
    runs = sorted(runs.select("first", "part", "count", "words").collect())
    first_ids, partition_ids, counts, n_words = (
        np.array(runs, np.int64).reshape(-1, 4).T
    )
    rank_offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    rank_offsets[partition_ids] = bounds(n_words)[:-1] - first_ids
    vocabulary = indexed.select(
        "word", "count", (col("place") + lit(rank_offsets)[col("part")]).alias("rank")
    )
    short_word = when(
        octet_length("word") <= size_config.listed_bytes, col("word")
    ).alias("word")
    top_words = (
        vocabulary.filter(col("rank") < size_config.listed_words)
        .select("rank", short_word)
        .toArrow()
        .sort_by("rank")
    )
    return Lexicon(
        vocabulary,
        to_contiguous_array(top_words["word"]),
        WordClassHierarchy(counts, n_words),
    )


def _encode_documents(
    docs: DataFrame, lexicon: Lexicon, *passthrough_columns: Column
) -> Snapshot:
    """Return the passthrough columns, packed ``ranks`` from the broadcast lookup, and ``joined`` ranks for the rest."""
    broadcast_words = SelfContainedBroadcast(docs.sparkSession, lexicon.listed)
    texts = docs.select(*passthrough_columns, text())
    schema = (
        f"{texts.drop('text').schema.toDDL()}, ranks binary, unlisted array<string>"
    )
    partially_encoded = texts.mapInArrow(
        lambda batches: _lookup_token_ranks(batches, broadcast_words.load()), schema
    )
    # Materialise the row ids before using them as a join key, so a task retry cannot change them.
    with _limit_arrow_batch_size(docs.sparkSession), with_defaults(
        docs.sparkSession, _COMPACT_FILES
    ):
        snapshot = Snapshot(
            partially_encoded.withColumn("row", monotonically_increasing_id())
        )
    broadcast_words.release()
    n_partitions = max(snapshot.rows.rdd.getNumPartitions(), 1)
    matched = snapshot.rows.select(
        "row", posexplode("unlisted").alias("gap", "word")
    ).join(lexicon.vocabulary, "word")
    packed_matches = matched.select(
        "row", (shiftleft(col("gap").cast("long"), 32) + col("rank")).alias("fill")
    )
    joined_ranks = (
        packed_matches.repartition(n_partitions, "row")
        .groupBy("row")
        .agg(collect_list("fill").alias("joined"))
    )
    rows = (
        snapshot.rows.drop("unlisted")
        .repartition(n_partitions, "row")
        .join(joined_ranks, "row", "left")
    )
    with with_defaults(docs.sparkSession, _COMPACT_FILES | _HASH_JOINS):
        encoded = Snapshot(rows.sortWithinPartitions("row").drop("row"))
    snapshot.release()
    return encoded


def _lookup_token_ranks(
    batches: Iterable[pa.RecordBatch], top_words: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its token ranks (-1 if not in ``top_words``) and a list of the unmatched tokens."""
    tokenised = (
        (rows.drop_columns("text"), *_tokenise(rows["text"]))
        for rows in split_text_batches(batches, _SLICE_BYTES)
    )
    # Each lookup rebuilds the word list's hash table, so look up several slices at once.
    while chunks := list(islice(tokenised, _SLICES_PER_LOOKUP)):
        matches = pc.index_in(
            pa.chunked_array([words for _, words, _ in chunks]), top_words
        )
        offset = 0
        for rows, words, n_words in chunks:
            order = np.insert(
                np.arange(len(words) - 1), bounds(n_words)[1:], len(words) - 1
            )
            ranks = matches.slice(offset, len(words)).fill_null(-1).to_numpy()[order]
            unmatched = to_list_array(
                words.take(order[ranks < 0]),
                bounds(count_by_run(ranks < 0, n_words + 1)),
            )
            yield rows.append_column(
                "ranks", _pack_ranks(ranks, n_words + 1)
            ).append_column("unlisted", unmatched)
            offset += len(words)


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lower-cased words followed by one shared end token, and the word count of each text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    return pa.concat_arrays([words, pa.array([END], words.type)]), n_words


def _pack_ranks(ranks: np.ndarray, tokens_per_text: np.ndarray) -> pa.Array:
    """Pack ranks as four bytes each, split into byte planes per text so the mostly zero high bytes compress well."""
    planes = (ranks + 1).astype("<u4").view(np.uint8).reshape(-1, 4).T.copy()
    return pa.array(
        [
            planes[:, start:stop].copy().tobytes()
            for start, stop in pairwise(bounds(tokens_per_text))
        ],
        pa.binary(),
    )


def _unpack_ranks(packed: pa.Array) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(4, -1)
            for buffer in packed.to_pylist()
        ]
    )
    return planes.T.copy().view("<u4").ravel().astype(np.int64) - 1


def _assign_training_step(steps: int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), text()), lit(steps))


def _train(
    encoded: DataFrame,
    lexicon: Lexicon,
    size_config: ModelSizeConfig,
    steps: int,
    rate: float,
    seed: int,
) -> LanguageModel:
    n_tokens = int(lexicon.classes.masses[-1])
    vocab_size = lexicon.classes.unseen
    weights = np.zeros(size_config.slots(n_tokens, vocab_size), np.float32)
    n_tasks = n_tokens // (steps * _TOKENS_PER_TRAINER) + 1
    for step in range(steps):
        step_docs = encoded.filter(col("step") == step).select("ranks", "joined")
        broadcast_model = SelfContainedBroadcast(
            encoded.sparkSession, (lexicon.classes, weights)
        )
        weights += _compute_mean_delta(
            step_docs, n_tasks, broadcast_model, rate / (step + 1) ** 0.5, seed
        )
        broadcast_model.release()
    return LanguageModel(n_tokens, vocab_size, lexicon, weights)


def _score_encoded_documents(encoded: Snapshot, model: LanguageModel) -> DataFrame:
    spark = encoded.rows.sparkSession
    broadcast_model = SelfContainedBroadcast(
        spark, (model.lexicon.classes, model.weights)
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    with _limit_arrow_batch_size(spark):
        scores = materialize(
            encoded.rows.mapInArrow(
                lambda batches: _score_batches(batches, *broadcast_model.load()), schema
            )
        )
    encoded.release()
    return scores


def _split_token_batches(
    batches: Iterable[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["ranks"]).to_numpy() // 4, max_tokens
        )


def _cache_aligned_table(values: np.ndarray | float, slots: int) -> np.ndarray:
    """Allocate a table filled with ``values``, aligned so that no block straddles two cache lines."""
    block_size = 1 << _LEVELS_PER_BLOCK
    buffer = np.empty(slots + block_size, np.float32)
    table = buffer[-buffer.ctypes.data // buffer.itemsize % block_size :][:slots]
    table[:] = values
    return table


def _group_by_rank(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``ranks``, the distinct ranks, and the count of each."""
    pairs = np.sort(
        ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
    )
    sorted_ranks = (pairs >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(sorted_ranks, prepend=-1) > 0)
    return (
        (pairs & 0xFFFFFFFF).view(np.int64),
        sorted_ranks.take(starts),
        np.diff(starts, append=len(ranks)),
    )


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the ranges given by ``starts`` and ``sizes``, and the range index of each."""
    range_indices = parent_indices(sizes)
    return (
        np.arange(len(range_indices))
        + (starts - bounds(sizes)[:-1]).take(range_indices),
        range_indices,
    )


def _turns(slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from a block's exit node to the nodes and branch signs on its path, zero-padded by level.

    Node 1 is the block's root. The children of node ``p`` are ``2p``, with sign -1, and ``2p + 1``, with sign 1.
    """
    nodes = np.zeros((2 << _LEVELS_PER_BLOCK, _LEVELS_PER_BLOCK), np.uint32)
    signs = np.zeros(nodes.shape, np.float32)
    for node in range(2, len(nodes)):
        parent, level = node // 2, node.bit_length() - 2
        nodes[node], signs[node] = nodes[parent], signs[parent]
        nodes[node, level], signs[node, level] = parent, 2 * (node % 2) - 1
    return nodes % slots, signs


def _reshape_by_level(values: np.ndarray) -> np.ndarray:
    """Rearrange values from shape (path segment, level) to (fetch, level, path segment)."""
    return (
        values.reshape(-1, _BLOCKS_PER_FETCH, _LEVELS_PER_BLOCK).swapaxes(1, 2).copy()
    )


class _TokenBatch:
    """A batch of encoded texts, holding each token's rank, feature hashes and path through the class hierarchy."""

    def __init__(self, rows: pa.RecordBatch, classes: WordClassHierarchy, slots: int):
        self.per_text = pc.binary_length(rows["ranks"]).to_numpy().astype(np.int64) // 4
        self.firsts = bounds(self.per_text)[:-1]
        self.ranks = _unpack_ranks(rows["ranks"])
        missing = np.flatnonzero(self.ranks < 0)
        missing_offsets, joined_ranks = np.divmod(flat(rows["joined"]), 1 << 32)
        self.ranks[missing] = classes.unseen
        self.ranks[
            missing[
                missing.searchsorted(self.firsts).repeat(list_lengths(rows["joined"]))
                + missing_offsets
            ]
        ] = joined_ranks

        context = {}
        lagged_ranks = self.ranks.astype(np.uint64)
        mask = np.uint64(slots - 1)
        for lag in range(1, max(map(max, TEMPLATES)) + 1):
            context[lag] = lagged_ranks = np.roll(lagged_ranks, 1)
            lagged_ranks[self.firsts] = classes.unseen + 1
        self.features = np.empty((len(self.ranks), len(TEMPLATES)), np.uint32)
        for template_index, lags in enumerate(TEMPLATES):
            hashes = np.array([template_index + 1], np.uint64)
            for lag in lags:
                hashes = mix(hashes, context[lag])
            self.features[:, template_index] = hashes & mask
        self._order, self.distinct, self._uses = _group_by_rank(self.ranks)
        self.word_of = np.empty_like(self.ranks)
        self.word_of[self._order] = parent_indices(self._uses)
        # Build inside the task: an unpickled array has its own dtype object, which makes ``add.at`` far slower.
        self._turns = _turns(slots)
        self._trace(classes, mask)

    def choices(
        self, batch: np.ndarray, weights: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Evaluate the branches on the paths of the tokens in ``batch``. Return each template's weight slots, the
        branch signs (0 for padding) and the log odds of the correct branch, shaped (fetch, level, path segment).

        This layout puts adjacent slots in different blocks, so the CPU overlaps their cache misses. In token order,
        most of the time would be spent stalling on one block after another.
        """
        words = self.word_of.take(batch)
        segment_counts = (
            self._depths.take(words) + (_LEVELS_PER_BLOCK - 1)
        ) // _LEVELS_PER_BLOCK
        offsets = bounds(segment_counts)
        segment_ids = np.zeros(offsets[-1] + -offsets[-1] % _BLOCKS_PER_FETCH, np.int64)
        starts = (words * self._ways.shape[1] - offsets[:-1]).repeat(segment_counts)
        segment_ids[: offsets[-1]] = self._ways.take(
            starts + np.arange(offsets[-1]), mode="wrap"
        )
        features = np.zeros((len(TEMPLATES), len(segment_ids)), np.uint32)
        features[:, : offsets[-1]] = (
            self.features.take(batch, axis=0).repeat(segment_counts, axis=0).T
        )
        block_hashes, exit_nodes, priors = (
            array.take(segment_ids, axis=0, mode="wrap") for array in self._legs
        )
        nodes, signs = (
            _reshape_by_level(array.take(exit_nodes, axis=0, mode="wrap"))
            for array in self._turns
        )
        slots, logits = [], np.zeros_like(signs)
        for hashes in features ^ block_hashes:
            slots.append(
                (hashes.reshape(-1, 1, _BLOCKS_PER_FETCH) ^ nodes).astype(np.int64)
            )
            logits += weights.take(slots[-1], mode="wrap")
        return slots, signs, (logits + _reshape_by_level(priors)) * signs

    def log_chances(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability.

        Tokens are processed in order of depth and rank, so each batch is a dense (level, token) matrix, repeated
        words share one path lookup, and shared blocks stay in the CPU cache.
        """
        log_probs = np.zeros(len(self.ranks))
        word_offsets = bounds(self._uses)
        for depth in range(1, self._depths.max() + 1):
            words = np.flatnonzero(self._depths == depth)
            tokens, word_indices = _expand_ranges(
                word_offsets.take(words), self._uses.take(words)
            )
            for start in range(0, len(tokens), _TOKENS_PER_TABLE):
                chunk = slice(start, start + _TOKENS_PER_TABLE)
                batch = self._order.take(tokens[chunk])
                batch_words = word_indices[chunk]
                paths, columns = (
                    self._levels(words[batch_words[0] : batch_words[-1] + 1], depth),
                    batch_words - batch_words[0],
                )
                hashes, priors, signs = (
                    array.take(columns, axis=1, mode="wrap") for array in paths
                )
                features = self.features.take(batch, axis=0).T.copy()
                logits, *terms = (
                    weights.take(hashes ^ feature, mode="wrap") for feature in features
                )
                for term in (*terms, priors):
                    logits += term
                logits *= signs
                branch_log_probs = np.minimum(logits, 0) - np.log(
                    1 + np.exp(-np.abs(logits))
                )
                log_probs[batch] = np.add.reduceat(branch_log_probs, [0])[0]
        return log_probs

    def _levels(self, words: np.ndarray, depth: int) -> list[np.ndarray]:
        """Return each branch's hash, prior log odds and sign, shaped (level, word), for ``words`` of equal depth."""
        segment_ids = (
            self._ways.take(words, axis=0)[:, : (depth - 1) // _LEVELS_PER_BLOCK + 1]
            .astype(np.int64)
            .ravel()
        )
        block_hashes, exit_nodes, priors = (
            array.take(segment_ids, axis=0, mode="wrap") for array in self._legs
        )
        nodes, signs = (
            array.take(exit_nodes, axis=0, mode="wrap") for array in self._turns
        )
        hashes = nodes.ravel() ^ block_hashes.repeat(_LEVELS_PER_BLOCK)
        return [
            array.reshape(len(words), -1).T[:depth] for array in (hashes, priors, signs)
        ]

    def _trace(self, classes: WordClassHierarchy, mask: np.uint64) -> None:
        """Compute the distinct words' paths breadth-first, splitting each class that contains any of them once.

        A path is a row of segments, one per block. A segment holds the block's hash, the path's exit node and the
        prior log odds by level. Segment 0 is padding and has no branches.
        """
        # Each class covers the ranks [low, high) and contains the distinct words [start, stop).
        low, high, start, stop = np.array(
            [[0], [classes.unseen + 1], [0], [len(self.distinct)]]
        )
        segments = [
            (
                np.zeros(1, np.uint32),
                np.zeros(1, np.uint8),
                np.zeros((1, _LEVELS_PER_BLOCK), np.float32),
            )
        ]
        paths, depth, active = [], 0, np.flatnonzero(high - low > 1)
        self._depths = np.zeros(len(self.distinct), np.int16)
        while len(active):
            low, high, start, stop = (
                array.take(active) for array in (low, high, start, stop)
            )
            level = depth % _LEVELS_PER_BLOCK
            depth = depth + 1
            if level == 0:
                block_hashes = (
                    mix(~low.astype(np.uint64), high.astype(np.uint64)) & mask
                ).astype(np.uint32)
                nodes, priors = np.ones(len(low), np.uint8), np.zeros(
                    (len(low), _LEVELS_PER_BLOCK), np.float32
                )
                active = np.arange(len(low))
                paths.append(np.zeros(len(self.distinct), np.int32))
            split_rank, priors[active, level] = classes.halve(low, high)
            split_index = self.distinct.searchsorted(split_rank)
            nonempty_children = np.flatnonzero(
                np.column_stack((start < split_index, split_index < stop))
            )
            child_bounds = (
                (low, split_rank),
                (split_rank, high),
                (start, split_index),
                (split_index, stop),
            )
            low, high, start, stop = (
                np.column_stack(pair).take(nonempty_children) for pair in child_bounds
            )
            parents = active.take(nonempty_children >> 1)
            block_hashes, nodes, priors = (
                array.take(parents, axis=0) for array in (block_hashes, nodes, priors)
            )
            nodes = 2 * nodes + (nonempty_children & 1).astype(np.uint8)
            active, leaves = np.flatnonzero(high - low > 1), np.flatnonzero(
                high - low == 1
            )
            self._depths[start[leaves]] = depth
            exits = leaves if depth % _LEVELS_PER_BLOCK else np.arange(len(low))
            words, segment_indices = _expand_ranges(
                start.take(exits), (stop - start).take(exits)
            )
            paths[-1][words] = segment_indices + sum(
                len(hashes) for hashes, _, _ in segments
            )
            segments.append(
                tuple(
                    array.take(exits, axis=0) for array in (block_hashes, nodes, priors)
                )
            )
        self._legs = [np.concatenate(arrays) for arrays in zip(*segments)]
        self._ways = (
            np.array(paths, np.int32).reshape(len(paths), len(self.distinct)).T.copy()
        )


def _compute_weight_deltas(
    batches: Iterable[pa.RecordBatch],
    classes: WordClassHierarchy,
    start: np.ndarray,
    rate: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on one partition from the ``start`` weights, and yield the weight deltas in slices."""
    weights = _cache_aligned_table(start, len(start))
    grad_sq_sums = _cache_aligned_table(_GUESS_ERROR**2, len(start))
    n_tokens = 0
    permute = np.random.default_rng(seed).permutation
    for rows in _split_token_batches(batches, _SLICE_TOKENS):
        tokens = _TokenBatch(rows, classes, len(weights))
        n_tokens += len(tokens.ranks)
        for batch in np.array_split(
            permute(len(tokens.ranks)), len(tokens.ranks) // _BATCH_TOKENS + 1
        ):
            slots, signs, logits = tokens.choices(batch, weights)
            grads = (signs * (1 - np.tanh(logits / 2)) / 2).ravel()
            squared_grads = grads * grads
            scaled_grads = grads * np.float32(rate)
            for template_slots in map(np.ravel, slots):
                np.add.at(grad_sq_sums, template_slots, squared_grads)
                buffer = grad_sq_sums.take(template_slots, mode="wrap")
                np.add.at(
                    weights,
                    template_slots,
                    np.divide(scaled_grads, np.sqrt(buffer, out=buffer), out=buffer),
                )
    if n_tokens:
        weights -= start
        deltas = np.array_split(weights.astype("<f2"), _WEIGHT_SLICES)
        columns = {
            "slice": range(len(deltas)),
            "change": [delta.tobytes() for delta in deltas],
        }
        yield pa.record_batch(columns | {"tokens": [n_tokens] * len(deltas)})


def _average_deltas(parts: pa.Table) -> pa.Table:
    """Average a group of deltas for one weight slice, weighted by token count."""
    deltas = [np.frombuffer(buffer, "<f2") for buffer in parts["change"].to_pylist()]
    token_counts = parts["tokens"].to_numpy()
    mean_delta = (
        np.average(deltas, axis=0, weights=token_counts).astype("<f2").tobytes()
    )
    group_key = {name: parts[name][:1] for name in ("team", "slice")}
    return pa.table(
        group_key | {"change": [mean_delta], "tokens": [token_counts.sum()]}
    )


def _compute_mean_delta(
    encoded: DataFrame,
    n_tasks: int,
    broadcast_model: SelfContainedBroadcast,
    rate: float,
    seed: int,
) -> np.ndarray:
    """Train in up to ``n_tasks`` tasks and average their weight deltas by tree aggregation with bounded fan-in."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compute_weight_deltas(batches, *broadcast_model.load(), rate, seed)

    schema = "slice long, change binary, tokens long"
    deltas = (
        encoded.coalesce(n_tasks)
        .mapInArrow(train_partition, schema)
        .withColumn("team", spark_partition_id())
    )
    while n_tasks:
        grouped = deltas.withColumn(
            "team", floor(col("team") / _CHANGES_PER_MEAN)
        ).groupBy("team", "slice")
        deltas = grouped.applyInArrow(_average_deltas, f"team long, {schema}")
        n_tasks = n_tasks // _CHANGES_PER_MEAN
    with _limit_arrow_batch_size(encoded.sparkSession):
        mean_deltas = sorted(deltas.select("slice", "change").collect())
    return (
        np.frombuffer(b"".join(row.change for row in mean_deltas), "<f2")
        if mean_deltas
        else np.zeros(1)
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], classes: WordClassHierarchy, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    smoothed_total = classes.masses[-1] + classes.unseen + 1
    weights = _cache_aligned_table(weights, len(weights))
    for rows in _split_token_batches(batches, _SCORED_TOKENS):
        tokens = _TokenBatch(rows, classes, len(weights))
        counts = classes.count_of(tokens.distinct) * (tokens.distinct < classes.unseen)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": tokens.per_text,
                "n_known": count_by_run(tokens.ranks < classes.unseen, tokens.per_text),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / smoothed_total)[tokens.word_of],
                    tokens.firsts,
                ),
                "score": np.add.reduceat(tokens.log_chances(weights), tokens.firsts)
                / np.log(10),
            }
        )
