import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest

import corpus_pipeline
from tallylake.operators.sizing import SMALL_INPUT_BYTES
from tallylake.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import collect_dicts, collect_as_map, settings, values

FOOTER = generate_text("footer", 6)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        make_document(
            doc_id, f"{generate_text(doc_id, 120)}\n{FOOTER}", source="abc"[doc_id % 3]
        )
        for doc_id in range(90)
    ]
    # Use different line breaks so that only document-level deduplication can detect the near-duplicate.
    rows += [
        make_document(100, generate_text("long", 2000)),
        make_document(101, generate_text("long", 2000).replace("\n", " ") + " more"),
    ]
    rows += [
        make_document(200, generate_text(0, 120).replace(" ", "### ")),
        make_document(201, "buy now " * 60),
        make_document(202, None),
    ]
    docs, results = make_corpus_df(rows), []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, str(tmp_path)))
        )
    filtered_df, line_deduped_df, doc_deduped_df, mixed_df, packed_df = results

    assert all(result.columns == docs.columns for result in results[:-1])
    assert (
        values(filtered_df, "doc_id")
        == values(line_deduped_df, "doc_id")
        == [*range(90), 100, 101]
    )
    assert [
        doc_id
        for doc_id, text in collect_as_map(line_deduped_df, "doc_id", "text").items()
        if FOOTER in text
    ] == [89]
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_dicts(line_deduped_df)
    )
    assert values(doc_deduped_df, "doc_id") == [*range(90), 100]
    words_before, words_after = (
        sum(len(split_words(text)) for text in values(result, "text"))
        for result in (doc_deduped_df, mixed_df)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.02)
        and max(Counter(values(mixed_df, "doc_id")).values()) == 2
    )
    assert values(packed_df.filter("start = 0"), "doc_id") == values(mixed_df, "doc_id")

    end_to_end_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert values(end_to_end_df, "doc_id", "start", "ids_crc32") == values(
        packed_df, "doc_id", "start", "ids_crc32"
    )


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 4),
        ("line_dedup", 11),
        ("simhash_near_dedup", 6),
        ("packing", 11),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, rows_out):
    rows = (
        make_documents(EDGE_CASE_TEXTS)
        + [make_document(9, generate_text(9))] * 2
        + [make_document(9, generate_text(10))]
    )
    rows += [
        make_document(None, generate_text(11), None, None),
        make_document(None, None, None, None),
    ]
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_corpus_df(rows), str(tmp_path)
        ).count()
        == rows_out
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("quality_rules", 0), ("line_dedup", 1), ("simhash_near_dedup", 1)],
)
def test_stage_shuffles_text_at_most_once(spark, sample_dir, name, shuffles):
    with settings(
        spark, {SMALL_INPUT_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, spark.read.parquet(f"{sample_dir}/documents.parquet"), ""
        )
        with redirect_stdout(StringIO()) as plan:
            result_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(text|row|first)#", plan.getvalue()))
        == shuffles
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
