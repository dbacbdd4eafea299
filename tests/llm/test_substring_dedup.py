import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake.llm import comparison_sql, queries, substring_dedup
from tallylake.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    fetch_sql_rows,
    split_words,
)
from tests.support import collect_dicts, values


def brute_force_substring_dedup(rows: list[dict], width: int) -> Counter:
    def iter_windows(row: dict):
        words = split_words(row["text"])
        return enumerate(
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    def sort_key(row: dict) -> float:
        return math.inf if row["doc_id"] is None else row["doc_id"]

    first_seen = {
        window: sort_key(row)
        for row in sorted(rows, key=sort_key, reverse=True)
        for _, window in iter_windows(row)
    }
    results = Counter()
    for row in rows:
        removed = {
            start + i
            for start, window in iter_windows(row)
            if first_seen[window] < sort_key(row)
            for i in range(width)
        }
        words = split_words(row["text"])
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[row["doc_id"], deduped_text, len(words), len(removed)] += 1
    return results


def test_removes_thirteen_word_duplicates_but_not_twelve(spark):
    passage = [f"w{i}" for i in range(13)]
    texts = [
        passage,
        ["a", *passage, "b", "c", *passage],
        passage[:12],
        [word.upper() for word in passage],
        passage,
    ]
    deduped = {
        row["doc_id"]: row
        for row in collect_dicts(
            remove_repeated_windows(
                make_corpus_df(make_documents(map(" \n".join, texts)))
            )
        )
    }
    assert [deduped[doc_id]["n_removed"] for doc_id in range(5)] == [0, 26, 0, 0, 13]
    assert (deduped[1]["text"], deduped[4]["text"]) == ("a b c", "")
    assert deduped[1]["removed"] == [
        {"start": 1, "stop": 14},
        {"start": 16, "stop": 29},
    ]
    assert (deduped[0]["removed"], deduped[4]["removed"]) == (
        [],
        [{"start": 0, "stop": 13}],
    )


@pytest.mark.parametrize(
    ("width", "depth", "bucket_bytes"),
    [(13, 4, 1 << 23), (5, 1, 20_000), (1, 2, 1 << 23)],
)
def test_edge_cases_match_brute_force_across_sketch_configs(
    spark, width, depth, bucket_bytes
):
    rng = random.Random(2)
    passages = [generate_text(i, 15) for i in range(150)]
    texts = [" ".join([passages[0], *rng.choices(passages, k=3)]) for _ in range(80)]
    low_entropy_texts = [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            *low_entropy_texts,
            "z " * 500,
            "z " * 14,
            f"{generate_text(0, 60_000)} {passages[7]}",
        ]
    )
    rows += [
        rows[6],
        rows[30],
        make_document(None, texts[0]),
        make_document(None, generate_text("own")),
        make_document(-5, passages[3]),
    ]
    deduped_df = remove_repeated_windows(
        make_corpus_df(rows), width, depth, bucket_bytes
    )
    assert Counter(
        values(deduped_df, "doc_id", "text", "n_words", "n_removed")
    ) == brute_force_substring_dedup(rows, width)


def test_sketch_flags_all_duplicates_with_few_false_positives():
    def make_bucket(bucket_id: int) -> substring_dedup._WindowBucket:
        columns = {
            "doc_id": [bucket_id],
            "text": [
                f"{generate_text(bucket_id, 20_000)} {generate_text('shared', 112)}"
            ],
            "bucket": [bucket_id],
        }
        return substring_dedup._WindowBucket(pa.table(columns), width=13, shards=1)

    buckets = [make_bucket(0), make_bucket(1)]
    estimates = substring_dedup._estimate_repeats(
        pa.concat_tables(bucket.sketch_parts() for bucket in buckets), depth=4
    )
    flagged_hashes = buckets[0].high[buckets[0]._flags(estimates["repeated"][:1])]
    shared_hashes = np.intersect1d(buckets[0].high, buckets[1].high)
    assert len(shared_hashes) == 100 and np.isin(shared_hashes, flagged_hashes).all()
    assert len(flagged_hashes) < 0.02 * len(buckets[0].high)


def test_fingerprints_matching_in_only_one_half_are_grouped_separately():
    order, boundaries = substring_dedup._group_fingerprints(
        np.array([7, 7, 3, 7]), np.array([1, 2, 1, 1])
    )
    assert [sorted(group) for group in np.split(order, boundaries[1:-1])] == [
        [2],
        [0, 3],
        [1],
    ]


def test_all_three_passes_share_one_text_shuffle(spark, sample_dir):
    report_df = queries.repeated_passages(spark, sample_dir)
    report_df.collect()
    assert (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_windows(make_corpus_df([])).count() == 0


def test_report_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(
        comparison_sql.REPEATED_PASSAGES_SQL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert values(queries.repeated_passages(spark, sample_dir)) == expected
