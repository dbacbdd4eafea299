import math
import pickle
import random
import zlib
from collections import Counter
from functools import cache, reduce
from itertools import accumulate
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tallylake.llm import comparison_sql, language_model, queries
from tallylake.llm.batches import mix
from tallylake.llm.language_model import (
    END,
    TEMPLATES,
    ModelSizeConfig,
    score_documents,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    ascii_lower,
    make_documents,
    generate_text,
    fetch_sql_rows,
    split_words,
)
from tests.support import collect_as_map, settings, values

SMALL_SHAPE = ModelSizeConfig(listed_words=60, max_slots=1 << 14)


def patterned(seed: int, phrases: int = 30) -> str:
    """Generate three-word phrases where the first word determines the last and the middle word is random."""
    rng = random.Random(seed)
    return " ".join(
        f"open{kind} {generate_text(rng.random(), 1)} close{kind}"
        for kind in rng.choices(range(4), k=phrases)
    )


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


TRAINING_DOCS = make_documents([*EDGE_CASE_TEXTS, *map(patterned, range(400))])
TOKEN_COUNTS = Counter(
    token for row in TRAINING_DOCS for token in tokenize(row["text"])
)
TOKEN_RANKS = {
    word: rank
    for rank, word in enumerate(
        sorted(TOKEN_COUNTS, key=lambda word: (-TOKEN_COUNTS[word], word))
    )
}
CUMULATIVE_COUNTS = [0, *accumulate([*map(TOKEN_COUNTS.get, TOKEN_RANKS), 1])]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_corpus_df(TRAINING_DOCS), SMALL_SHAPE)


def hashed(*numbers: int) -> int:
    return int(
        reduce(mix, (np.array([number % 2**64], np.uint64) for number in numbers))[0]
    )


@cache
def middle_of(low: int, high: int) -> int:
    midpoint = (CUMULATIVE_COUNTS[low] + CUMULATIVE_COUNTS[high]) // 2
    return min(
        range(low + 1, high),
        key=lambda rank: (abs(CUMULATIVE_COUNTS[rank] - midpoint), -rank),
    )


def reference_probability(model, token: str, context: list[str]) -> float:
    """Compute a token's probability directly from the model weights, without vectorization."""
    *context_ranks, rank = [len(TOKEN_RANKS) + 1] * 3 + [
        TOKEN_RANKS.get(word, len(TOKEN_RANKS)) for word in [*context, token]
    ]
    features = [
        hashed(template_id, *(context_ranks[-lag] for lag in lags))
        for template_id, lags in enumerate(TEMPLATES, start=1)
    ]
    low, high, node, probability = 0, len(TOKEN_RANKS) + 1, 16, 1.0
    while high - low > 1:
        if node >= 16:
            block, node = hashed(~low, high), 1
        middle = middle_of(low, high)
        odds_ratio = math.exp(
            sum(
                float(model.weights[(feature ^ block ^ node) % len(model.weights)])
                for feature in features
            )
        )
        branch_masses = (
            CUMULATIVE_COUNTS[middle] - CUMULATIVE_COUNTS[low],
            (CUMULATIVE_COUNTS[high] - CUMULATIVE_COUNTS[middle]) * odds_ratio,
        )
        probability *= branch_masses[rank >= middle] / sum(branch_masses)
        low, high, node = (
            (middle, high, 2 * node + 1) if rank >= middle else (low, middle, 2 * node)
        )
    return probability


def test_probabilities_sum_to_one_including_unknown_token(model):
    assert (
        len(model.lexicon.listed)
        <= SMALL_SHAPE.listed_words
        < model.types
        == len(TOKEN_COUNTS)
    )
    assert sum(
        reference_probability(model, word, ["open1", "ny."])
        for word in [*TOKEN_COUNTS, "?"]
    ) == pytest.approx(1)


def test_context_distinguishes_low_frequency_words(spark):
    pairs = [f"ask{i} reply{i}" for i in range(3000)]
    mismatched_pairs = [f"ask{i} reply{(i + 1500) % 3000}" for i in range(3000)]
    trained_model = train_language_model(
        make_corpus_df(make_documents(pairs * 60)),
        ModelSizeConfig(listed_words=1024),
        steps=1,
    )
    scores = collect_as_map(
        score_documents(
            make_corpus_df(make_documents(pairs + mismatched_pairs)), trained_model
        ),
        "doc_id",
        "score",
    )
    assert min(scores[i] - scores[i + 3000] for i in range(3000)) > 1


def test_weight_count_scales_with_corpus_up_to_max_slots(model):
    small_model = train_language_model(
        make_corpus_df(make_documents(["a b c"])), SMALL_SHAPE, steps=1
    )
    assert len(small_model.weights) < len(model.weights) == SMALL_SHAPE.max_slots
    assert [
        ModelSizeConfig().slots(n_tokens, 1000) for n_tokens in (10**3, 10**5, 10**12)
    ] == [1 << 16, 1 << 22, 1 << 23]


def test_vocabulary_join_and_in_memory_lookup_give_same_weights_and_scores(spark):
    docs = make_corpus_df(TRAINING_DOCS, partitions=1).sortWithinPartitions("doc_id")
    lookup_model = train_language_model(docs, steps=1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        join_model = train_language_model(
            docs, ModelSizeConfig(listed_words=20, listed_bytes=4), steps=1
        )
    assert collect_as_map(join_model.lexicon.vocabulary, "word", "rank") == TOKEN_RANKS
    assert np.array_equal(join_model.weights, lookup_model.weights)
    assert values(score_documents(docs, join_model)) == values(
        score_documents(docs, lookup_model)
    )


def test_train_and_score_fits_only_on_training_rows(spark):
    docs = make_corpus_df(TRAINING_DOCS, partitions=1).sortWithinPartitions("doc_id")
    is_training = col("doc_id") % 3 > 0
    expected_df = score_documents(
        docs, train_language_model(docs.filter(is_training), SMALL_SHAPE, steps=1)
    )
    assert values(
        language_model.train_and_score(docs, is_training, SMALL_SHAPE, steps=1)[1]
    ) == values(expected_df)


def test_edge_case_scores_match_reference(model):
    rows = (
        make_documents(
            [*EDGE_CASE_TEXTS, patterned(-1, 8), patterned(3, 8).upper(), "never seen"]
        )
        + [make_document(None, "a")] * 2
    )
    actual = values(score_documents(make_corpus_df(rows), model))
    assert len(actual) == len(rows)
    for row, (doc_id, n_tokens, n_known, base_score, score) in zip(rows, actual):
        tokens = tokenize(row["text"])
        assert (doc_id, n_tokens, n_known) == (
            row["doc_id"],
            len(tokens),
            sum(token in TOKEN_COUNTS for token in tokens),
        )
        smoothed_total = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
        assert base_score == pytest.approx(
            sum(
                math.log10((TOKEN_COUNTS[token] + 1) / smoothed_total)
                for token in tokens
            )
        )
        probabilities = [
            reference_probability(model, token, tokens[:i])
            for i, token in enumerate(tokens)
        ]
        assert score == pytest.approx(np.log10(probabilities).sum(), rel=1e-5)


def test_skip_gram_features_learn_non_adjacent_dependencies(model):
    matched_text = patterned(-2, 40_000)
    mismatched_text = (
        matched_text.replace("close0", "swap")
        .replace("close1", "close0")
        .replace("swap", "close1")
    )
    scored_df = score_documents(
        make_corpus_df(make_documents([matched_text, mismatched_text])), model
    )
    base_scores = collect_as_map(scored_df, "doc_id", "base_score")
    scores = collect_as_map(scored_df, "doc_id", "score")
    assert scores[0] > 0.85 * base_scores[0] and scores[0] > scores[1] + 5000


def compute_task_update(ranks: np.ndarray, initial_weights: np.ndarray) -> np.ndarray:
    """Return a task's weight deltas for one document, pickling the function and its state as Spark would."""
    hierarchy = language_model.WordClassHierarchy(
        np.diff(CUMULATIVE_COUNTS[:-1]), np.ones(len(TOKEN_RANKS), np.int64)
    )
    joined_ranks = pa.nulls(1, pa.list_(pa.int64()))
    batch = pa.record_batch(
        {
            "ranks": language_model._pack_ranks(ranks, [len(ranks)]),
            "joined": joined_ranks,
        }
    )
    compute_deltas, *state = pickle.loads(
        cloudpickle.dumps(
            (language_model._compute_weight_deltas, hierarchy, initial_weights)
        )
    )
    (deltas,) = compute_deltas([batch], *state, rate=0.1, seed=0)
    return np.frombuffer(b"".join(deltas["change"].to_pylist()), "<f2")


@pytest.mark.parametrize("slots", [8, 1 << 14])
def test_training_step_matches_reference(slots):
    rng = np.random.default_rng(1)
    ranks = rng.integers(len(TOKEN_RANKS), size=150) >> rng.integers(12, size=150)
    initial_weights = rng.random(slots, np.float32)
    padded_ranks = [len(TOKEN_RANKS) + 1] * 3 + ranks.tolist()
    gradients = np.zeros((len(TEMPLATES), 2, slots))
    for i, rank in enumerate(ranks, start=3):
        features = [
            hashed(template_id, *(padded_ranks[i - lag] for lag in lags))
            for template_id, lags in enumerate(TEMPLATES, 1)
        ]
        low, high, node = 0, len(TOKEN_RANKS) + 1, 16
        while high - low > 1:
            if node >= 16:
                block, node = hashed(~low, high), 1
            middle = middle_of(low, high)
            active_slots = [(feature ^ block ^ node) % slots for feature in features]
            branch_masses = CUMULATIVE_COUNTS[middle] - CUMULATIVE_COUNTS[low], (
                CUMULATIVE_COUNTS[high] - CUMULATIVE_COUNTS[middle]
            ) * math.exp(initial_weights[active_slots].sum())
            error = (rank >= middle) - branch_masses[1] / sum(branch_masses)
            gradients[range(len(TEMPLATES)), :, active_slots] += error, error**2
            low, high, node = (
                (middle, high, 2 * node + 1)
                if rank >= middle
                else (low, middle, 2 * node)
            )
    expected = (
        0.1 * gradients[:, 0] / np.sqrt(0.25 + gradients[:, 1].cumsum(axis=0))
    ).sum(axis=0)
    assert np.allclose(
        compute_task_update(ranks, initial_weights), expected, rtol=1e-3, atol=1e-5
    )


def test_weight_updates_are_vectorized_across_aligned_blocks():
    ranks = np.random.default_rng(1).integers(len(TOKEN_RANKS), size=3000)
    with mock.patch.object(np, "add", wraps=np.add) as mock_add:
        compute_task_update(ranks, np.zeros(1 << 20, np.float32))
    assert mock_add.at.call_count == 2 * len(TEMPLATES)
    for (table, slots, updates), _ in mock_add.at.call_args_list:
        assert np.mean(np.diff(slots // 16) == 0) < 0.1
        assert table.ctypes.data % 64 == 0
        assert table.dtype is updates.dtype is np.dtype(np.float32)


def test_rank_lookups_are_combined_and_preserve_batch_boundaries():
    texts = [f"word{i} " * i + "rare" for i in range(11)] + [""]
    vocabulary = [END, "word2", "word9"]
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]
    with mock.patch.object(pc, "index_in", wraps=pc.index_in) as mock_index_in:
        output_batches = list(
            language_model._lookup_token_ranks(batches, pa.array(vocabulary))
        )
    for doc_id, (text, batch) in enumerate(zip(texts, output_batches, strict=True)):
        expected_ranks = [
            vocabulary.index(token) if token in vocabulary else -1
            for token in tokenize(text)
        ]
        assert (
            batch["doc_id"].to_pylist(),
            language_model._unpack_ranks(batch["ranks"]).tolist(),
        ) == ([doc_id], expected_ranks)
        assert batch["unlisted"].to_pylist() == [
            [token for token in tokenize(text) if token not in vocabulary]
        ]
    assert mock_index_in.call_count == 2


def test_delta_average_is_weighted_by_token_count():
    deltas = {
        "slice": [3, 3],
        "change": [np.array([value], "<f2").tobytes() for value in (1, -1)],
        "tokens": [3, 1],
    }
    mean = language_model._average_deltas(pa.table(deltas | {"team": [0, 0]}))
    assert np.frombuffer(mean["change"][0].as_py(), "<f2").tolist() == [0.5]


def test_tree_aggregation_matches_single_stage_averaging(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TRAINER", 7000)
    docs = (
        make_corpus_df(TRAINING_DOCS)
        .repartition(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    single_stage_weights = train_language_model(docs, SMALL_SHAPE, steps=1).weights
    monkeypatch.setattr(language_model, "_CHANGES_PER_MEAN", 2)
    assert np.abs(single_stage_weights).max() > 0.5
    assert train_language_model(docs, SMALL_SHAPE, steps=1).weights == pytest.approx(
        single_stage_weights, abs=0.005
    )


def test_end_token_is_counted_when_too_rare_for_in_memory_vocabulary(spark):
    docs = make_corpus_df(make_documents(["a b " * 9, "a b c"]))
    tiny_model = train_language_model(
        docs, ModelSizeConfig(listed_words=2, max_slots=8), steps=1
    )
    expected = 2 * math.log10(11 / 28) + math.log10(2 / 28) + math.log10(3 / 28)
    assert values(score_documents(docs, tiny_model), "n_known", "base_score")[0] == (
        4,
        pytest.approx(expected),
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_model = train_language_model(make_corpus_df([]), SMALL_SHAPE, steps=1)
    assert values(
        score_documents(make_corpus_df(make_documents(["two words"])), empty_model)
    ) == [(0, 3, 0, 0.0, 0.0)]
    assert score_documents(make_corpus_df([]), empty_model).count() == 0


def test_report_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    expected = np.array(
        fetch_sql_rows(comparison_sql.BASE_SCORES_SQL, documents=docs, folds=folds)
    )
    report = np.array(values(queries.language_model_scores(spark, sample_dir)))
    assert report[:, :-1] == pytest.approx(expected, rel=1e-9)
    base_score, score = report[report[:, 1] == 1, -2:].T
    assert np.mean(score > base_score) > 0.9
