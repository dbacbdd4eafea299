import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallylake.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import collect_dicts, read_input_rows, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(row: dict) -> tuple:
    words = split_words(row["text"])
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (row["text"] or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in "".join(words))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def to_pipe_delimited(text: str) -> str:
    return text.replace(" ", " | ")


def test_edge_case_statistics_match_brute_force(spark):
    rng = random.Random(5)
    unique_words = [f"u{i}" for i in range(40)]
    boundary_texts = [
        " ".join([*"abcde", *unique_words[:count], *"abcde"]) for count in (40, 39)
    ]
    boundary_texts += [" ".join(unique_words[:10]), " ".join(unique_words[:9])]
    random_texts = [
        "".join(rng.choices("ab #\n\r ", k=rng.randint(0, 200))) for _ in range(60)
    ]
    rows = make_documents(
        [
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            *random_texts,
            generate_text(0, 150_000),
            "x\n x\nx\n \n \nx",
        ]
    )
    rows += [rows[0], make_document(None, generate_text(1), lang=None, source=None)]
    evaluated_df = quality.evaluate_quality(make_corpus_df(rows))
    assert Counter(values(evaluated_df, *BASE_COLUMNS)) == Counter(
        map(base_statistics, rows)
    )
    assert [base_statistics(row)[-1] for row in rows[:4]] == [False, True, False, True]
    assert evaluated_df.filter(
        "base_failed AND (kept OR distance IS NOT NULL) OR kept IS NULL"
    ).isEmpty()


def test_outliers_are_detected_per_source_at_twenty_percent_contamination(
    spark, large_plans
):
    rows = [
        make_document(doc_id, generate_text(doc_id, 80 + doc_id))
        for doc_id in range(160)
    ]
    rows += [
        make_document(doc_id, to_pipe_delimited(generate_text(doc_id, 150)))
        for doc_id in range(160, 200)
    ]
    rows += [
        make_document(
            doc_id, to_pipe_delimited(generate_text(doc_id, 150)), source="tables"
        )
        for doc_id in range(200, 260)
    ]
    docs = make_corpus_df(rows)
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [*range(160), *range(200, 260)]


def test_rejects_repeated_short_lines_and_spam_that_pass_base_rules(spark):
    # Both low-quality texts are synthetic.
    repeated_lines = "\n".join(
        f"tor\nvik\nsund\n{word}"
        for word in dict.fromkeys(split_words(generate_text("menu", 60)))
    )
    spam = "$$$ WIN #1 >>> 100% FREE *** 4U &&& 777 <<< NOW!!!"
    evaluated_df = quality.evaluate_quality(
        make_corpus_df(
            make_documents(
                [
                    *(generate_text(doc_id, 150) for doc_id in range(60)),
                    repeated_lines,
                    spam,
                ]
            )
        )
    )
    assert values(evaluated_df, "doc_id", "base_failed", "kept") == [
        (doc_id, False, doc_id < 60) for doc_id in range(62)
    ]


def test_duplicates_do_not_bias_quality_baseline(spark):
    texts = [generate_text(doc_id, 150) for doc_id in range(60)] + [
        to_pipe_delimited(generate_text("flood", 150))
    ] * 600
    assert values(
        quality.drop_low_quality(make_corpus_df(make_documents(texts))), "doc_id"
    ) == list(range(60))


def test_small_groups_fall_back_to_language_or_corpus_baseline(spark):
    rows = [make_document(doc_id, generate_text(doc_id, 150)) for doc_id in range(60)]
    for i, (lang, source) in enumerate(
        [("north", None), ("south", "b"), (None, None)], start=1
    ):
        rows += [make_document(100 * i, generate_text(i, 150), lang, source)]
        rows += [
            make_document(-i, to_pipe_delimited(generate_text(i, 150)), lang, source)
        ] * 2
    retained_ids = values(quality.drop_low_quality(make_corpus_df(rows)), "doc_id")
    assert retained_ids == [*range(60), 100, 200, 300]


def test_robust_covariance_recovers_normal_distribution_despite_outliers(spark):
    rng = np.random.default_rng(6)
    n_features = len(quality.FEATURES)
    mixing_matrix = np.eye(n_features) + 0.3 * rng.normal(size=(n_features, n_features))
    points = np.vstack(
        [
            rng.normal(size=(5400, n_features)) @ mixing_matrix,
            12 + rng.normal(size=(600, n_features)),
        ]
    )
    features_df = spark.createDataFrame(
        [("g", point) for point in points.tolist()], "group string, x array<double>"
    )
    (estimate,) = collect_dicts(
        quality._fit_robust_covariance(features_df, support=0.75, max_steps=20)
    )
    whitened = (
        mixing_matrix @ np.reshape(estimate["whitening"], (n_features, n_features)).T
    )
    assert np.abs(estimate["centre"]).max() < 0.1
    assert np.abs(whitened.T @ whitened - np.eye(n_features)).max() < 0.2


def test_chi_squared_quantiles_match_reference_values():
    assert quality.chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert quality.chi_squared_quantile(0.999, 9) == pytest.approx(27.877, abs=1e-3)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_returns_no_rows_without_valid_documents(spark, texts):
    assert quality.drop_low_quality(make_corpus_df(make_documents(texts))).count() == 0


def test_report_matches_brute_force_and_manual_labels(spark, sample_dir):
    report = queries.quality_verdicts(spark, sample_dir)
    assert values(report, *BASE_COLUMNS) == sorted(
        map(base_statistics, read_input_rows(sample_dir, "documents"))
    )
    labelled_df = report.filter(~col("base_failed")).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        values(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.1
