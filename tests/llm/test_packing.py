import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import packing, queries
from tallylake.llm.encoding import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
)
from tests.support import collect_dicts, read_input_rows, values

FRAGMENTS = [
    *" \n\r.,;!?'<1sKÉİΣжʰ#&",
    "Word",
    "the",
    "'ll",
    "\u0301",
    "\u00a0",
    "\u0338",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return Encoder(tokenizer.to_str(), end_id=2, by_word=True)


def expected_pieces(rows: list[dict], tokenizer_name: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    pieces = Counter()
    for row in rows:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            pieces[
                row["doc_id"], start, len(ids), ids[start : start + capacity].tobytes()
            ] += 1
    return pieces


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each packed sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tree_based_first_fit_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert packing.first_fit(sizes, 20) == expected


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)],
)
def test_packs_every_token_exactly_once_for_edge_case_rows(spark, name, by_word):
    tokenizer_edge_cases = [
        "ΟΔΟΣ ΟΔΟΣ",
        "e ́ é",
        "it 's it's <|endoftext|> 12.5%",
        "x" * 5000,
        generate_text(0, 30_000),
    ]
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            *tokenizer_edge_cases,
            *(generate_text(i, i) for i in range(150)),
        ]
    )
    rows += [
        rows[40],
        rows[40],
        make_document(None, "no id"),
        make_document(40, "another text"),
    ]
    options = {"end_id": 2, "capacity": 256, "by_word": by_word, "group_bytes": 100_000}
    packed_df = packing.pack_documents(
        make_corpus_df(rows), tokenizer_file(name), **options
    )
    assert Counter(
        values(packed_df, "doc_id", "start", "doc_tokens", "token_ids")
    ) == expected_pieces(rows, name, 256)
    lengths = sequence_lengths(collect_dicts(packed_df))
    assert max(lengths) == 256 and sum(lengths) > 0.97 * 256 * len(lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_by_word_matches_tokenizer_ids(word_encoder, tokenizer, texts):
    encoded_batches = word_encoder.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    actual = [
        np.frombuffer(id_bytes, word_encoder.id_type).tolist()
        for _, ids in encoded_batches
        for id_bytes in ids.to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_packing_depends_on_seed_but_not_partitioning(spark):
    rows = make_documents([generate_text(i, 20) for i in range(200)])

    def get_placements(partitions: int, seed: int) -> list:
        options = {"end_id": 2, "capacity": 256, "group_bytes": 8000, "seed": seed}
        packed_df = packing.pack_documents(
            make_corpus_df(rows, partitions), tokenizer_file(), **options
        )
        return values(packed_df, "doc_id", "sequence_id", "offset")

    assert (
        get_placements(1, seed=0)
        == get_placements(5, seed=0)
        != get_placements(1, seed=1)
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    docs = make_corpus_df([make_document(1, "the same row")] * 1000)
    packed_df = packing.pack_documents(
        docs, tokenizer_file(), end_id=2, group_bytes=3000
    )
    group_sizes = Counter(
        sequence_id >> 32 for sequence_id in values(packed_df, "sequence_id")
    )
    assert group_sizes.total() == 1000 and max(group_sizes.values()) < 200


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, tokenizer):
    docs = make_corpus_df(make_documents(["a " * 12, "a " * 7, "a"]))
    packed_df = packing.pack_documents(docs, tokenizer_file(), end_id=2, capacity=16)
    (token_id,) = tokenizer.encode("a").ids
    sequences = values(
        packing.assemble_sequences(packed_df, pad_id=9, capacity=16),
        "length",
        "offsets",
        "token_ids",
    )
    assert [
        (length, offsets, np.frombuffer(ids, "<u4").tolist())
        for length, offsets, ids in sequences
    ] == [
        (8, [0], [token_id] * 7 + [2]),
        (15, [0, 13], [token_id] * 12 + [2, token_id, 2, 9]),
    ]


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        packing.pack_documents(
            make_corpus_df([]),
            tokenizer_file("byte_bpe_50k.json"),
            end_id=2,
            by_word=True,
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_training_documents(make_corpus_df([])).count() == 0


def test_report_has_expected_checksums_and_low_padding(spark, sample_dir):
    expected = expected_pieces(
        read_input_rows(sample_dir, "documents"), queries.TOKENIZER_FILENAME, 4096
    )
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    actual = [
        (piece["doc_id"], piece["start"], piece["doc_tokens"], piece["ids_crc32"])
        for piece in pieces
    ]
    assert sorted(actual) == sorted(
        (*piece_key, zlib.crc32(ids)) for *piece_key, ids in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
