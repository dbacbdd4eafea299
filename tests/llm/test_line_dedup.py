import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tallylake.llm import comparison_sql, line_dedup, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    ascii_lower,
    make_documents,
    generate_text,
    fetch_sql_rows,
    write_corpus,
)
from tests.support import collect_dicts, collect_as_map, values

MENU = "Home | About | Contact us"


def brute_force_line_dedup(rows: list[dict]) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            docs_by_line[normalize(line)].add(
                (row["doc_id"] is not None, row["doc_id"])
            )

    def should_keep(line: str, doc_id: int | None) -> bool:
        return (
            len(normalize(line)) < 20
            or len(docs_by_line[normalize(line)]) < 3
            or max(docs_by_line[normalize(line)])[1] == doc_id
        )

    def deduplicate_text(row: dict) -> str | None:
        return row["text"] and "\n".join(
            line for line in row["text"].split("\n") if should_keep(line, row["doc_id"])
        )

    return Counter((row["doc_id"], deduplicate_text(row)) for row in rows)


def test_duplicate_line_keeps_all_occurrences_in_last_document_only(spark):
    texts = [
        f"{MENU}\nfirst",
        f"second\n\t {MENU.upper()} \r",
        MENU,
        f"{MENU}\nlast\n{MENU}",
    ]
    deduped_df = line_dedup.deduplicate_lines(make_corpus_df(make_documents(texts)))
    assert collect_as_map(deduped_df, "doc_id", "text") == {
        0: "first",
        1: "second",
        2: "",
        3: texts[3],
    }


def test_keeps_lines_under_twenty_code_points_or_in_fewer_than_three_documents(spark):
    short_line = "\U0001f600" * 19
    long_line = "é" * 20
    rare_line = "in just two documents, but thrice"
    texts = [
        f"{short_line}\n{long_line}\n{rare_line}\n{rare_line}",
        f"{short_line}\n{long_line}\n{rare_line}",
        f"{short_line}\n{long_line}",
        long_line.upper(),
    ]
    actual = collect_as_map(
        line_dedup.deduplicate_lines(make_corpus_df(make_documents(texts))),
        "doc_id",
        "text",
    )
    assert actual == {
        0: f"{short_line}\n{rare_line}\n{rare_line}",
        1: f"{short_line}\n{rare_line}",
        2: texts[2],
        3: texts[3],
    }


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    texts = ["\n".join(["a", "b", *[MENU] * 500, "c", MENU]), MENU, MENU]
    bitmaps = line_dedup.build_keep_bitmaps(make_corpus_df(make_documents(texts)))
    assert bitmaps.columns == ["key", "flips"]
    assert {row["key"]["doc_id"]: row["flips"] for row in collect_dicts(bitmaps)} == {
        0: [2, 502, 503, 504],
        1: [0, 1],
    }


def test_edge_cases_skewed_lines_and_long_text_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 6) for seed in range(400)]
    texts = ["\n".join([MENU, *rng.choices(line_pool, k=3)]) for _ in range(400)]
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            "\n".join(rng.choices([*line_pool, "-"], [1] * 400 + [400], k=50_000)),
            *texts,
        ]
    )
    rows += [
        rows[20],
        rows[-1],
        make_document(None, texts[0]),
        make_document(None, texts[1]),
        make_document(30, texts[2]),
    ]
    docs = make_corpus_df(rows)
    deduped_df = line_dedup.deduplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(values(deduped_df, "doc_id", "text")) == brute_force_line_dedup(rows)


def test_line_in_every_document_is_detected_as_skewed_and_deduplicated(spark):
    docs = make_corpus_df(
        make_documents([f"{MENU}\n{doc_id}" for doc_id in range(600)])
    )
    assert (
        len(
            line_dedup._find_skewed_lines(
                line_dedup._extract_line_occurrences(docs, 20)
            )
        )
        == 1
    )
    actual = collect_as_map(line_dedup.deduplicate_lines(docs), "doc_id", "text")
    assert actual == {doc_id: str(doc_id) for doc_id in range(599)} | {
        599: f"{MENU}\n599"
    }


def test_plan_range_partitions_hashes_and_has_no_python_udfs(spark):
    plan = (
        line_dedup.build_keep_bitmaps(make_corpus_df(make_documents([MENU] * 3)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "rangepartitioning(high" in plan and "hashpartitioning(high" not in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "text#")
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate_lines(make_corpus_df([])).count() == 0


def test_report_matches_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, make_documents([*EDGE_CASE_TEXTS, MENU] * 3)),
    ):
        expected = fetch_sql_rows(
            comparison_sql.SHARED_LINES_SQL,
            documents=pq.read_table(f"{data_dir}/documents.parquet"),
        )
        assert values(queries.shared_lines(spark, data_dir)) == expected
