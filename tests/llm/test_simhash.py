import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallylake.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    ascii_lower,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import read_input_rows, values


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(n_nodes)
    for left, right in edges:
        min_label, max_label = sorted(labels[[left, right]])
        labels[labels == max_label] = min_label
    return labels.tolist()


def brute_force_edges(fingerprints: list[int], radius: int = 4):
    hashes = np.array(fingerprints, np.uint64)
    return zip(
        *np.nonzero(np.triu(np.bitwise_count(hashes[:, None] ^ hashes) <= radius, 1))
    )


def test_every_four_bit_difference_is_disjoint_from_at_least_one_mask():
    masks = np.array(simhash.build_covering_masks(4), np.int64).view(np.uint64)
    differences = np.bitwise_or.reduce(
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64), axis=1
    )
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_second_level_masks_leave_at_most_sixteen_bits_unset():
    refined_masks = [
        simhash.build_covering_masks(4, mask)
        for mask in simhash.build_covering_masks(4)
    ]
    assert (
        np.bitwise_count(np.array(refined_masks, np.int64).view(np.uint64)).min() >= 48
    )


@pytest.mark.parametrize(("radius", "crowd"), [(4, 4096), (4, 3), (2, 32), (6, 4096)])
def test_connected_components_match_brute_force_including_oversized_buckets(
    spark, large_plans, radius, crowd
):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = simhash.build_hamming_edges(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"),
        radius,
        crowd,
    ).distinct()
    actual_edges = [
        (signed_fingerprints.index(left), signed_fingerprints.index(right))
        for left, right in values(edges_df)
    ]
    assert reference_connected_components(
        len(fingerprints), actual_edges
    ) == reference_connected_components(
        len(fingerprints), brute_force_edges(fingerprints, radius)
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        "a b c d e",
        "a a a a a a b",
        generate_text(0, 300_000),
    ]
    actual = values(
        simhash.compute_fingerprints(make_corpus_df(make_documents(texts))),
        "key.doc_id",
        "fingerprint",
    )
    assert [value % 2**64 for _, value in actual] == list(map(fingerprint, texts))


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    long_text = generate_text("long", 3000)
    other_text = generate_text("other")
    null_id_text = generate_text("unnamed")
    rows = [
        make_document(5, long_text),
        make_document(3, f"{long_text} more"),
        make_document(None, long_text),
        make_document(8, long_text.upper()),
    ]
    rows += (
        [make_document(7, other_text)] * 3
        + [make_document(None, null_id_text)] * 2
        + [make_document(10, None), make_document(9, " ")]
    )
    docs = make_corpus_df(rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [3, 7, 9, None]
    group_sizes = Counter(
        values(simhash.find_near_duplicate_groups(docs), "component_id")
    )
    assert group_sizes == {3: 4, 7: 3, 9: 2, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_corpus_df([])).count() == 0


def test_report_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [fingerprint(row["text"]) for row in rows]
    component_roots = reference_connected_components(
        len(rows), brute_force_edges(fingerprints)
    )
    expected = [
        (row["doc_id"], f"{doc_fingerprint:016x}", rows[root]["doc_id"])
        for row, doc_fingerprint, root in zip(rows, fingerprints, component_roots)
    ]
    assert values(queries.near_duplicates(spark, sample_dir)) == expected
