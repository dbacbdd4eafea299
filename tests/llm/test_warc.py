import hashlib
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.llm import comparison_sql, queries, warc
from tallylake.llm.seekable_zstd import FrameReader, FrameWriter
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, fetch_sql_rows
from tests.support import collect_dicts, collect_as_map, values

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def page(
    page_id: int | None, html: str | None, url: str | None = "https://site.example/"
) -> dict:
    return {"page_id": page_id, "url": url, "html": html}


def pages(rows: list[dict]) -> DataFrame:
    conflicting_columns = dict.fromkeys(
        ["payload", "content", "page", "original"], lit("extra")
    )
    return (
        SparkSession.active()
        .createDataFrame(pa.Table.from_pylist(rows, PAGES))
        .repartition(2)
        .withColumns(conflicting_columns)
    )


def test_frames_support_random_access_and_standard_zstd_decoding():
    sink = io.BytesIO()
    records = [generate_text(i, i).encode() for i in range(1, 80)]
    writer = FrameWriter(sink, frame_bytes=1000, level=3)
    locations = [writer.add(record) for record in records]
    writer.finish()
    frame_reader = FrameReader(pa.BufferReader(sink.getvalue()))
    assert len(frame_reader) == locations[-1][0] + 1 > 10
    assert all(
        frame_reader.frame(frame)[offset : offset + len(record)] == record
        for (frame, offset), record in zip(locations, records)
    )
    stream_reader = zstandard.ZstdDecompressor().stream_reader(
        sink.getvalue(), read_across_frames=True
    )
    assert stream_reader.read() == b"".join(records)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(sink.getvalue()[:-1]))


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    # A synthetic page whose body and URL mimic WARC record syntax.
    injection_page = page(
        20,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        url="https://é.example/a b\r\nWARC-Type: x",
    )
    rows = [
        page(page_id, html)
        for page_id, html in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 200_000), generate_text(1, 500)]
        )
    ]
    rows += [injection_page, page(None, "no id", url=None), rows[-1]]
    archive_dir = str(tmp_path / "an archive 100%")
    warc.write_archive(pages(rows), archive_dir, frame_bytes=1000, bundle_bytes=2000)

    records_df = warc.read_archive(spark, archive_dir)
    payloads = [(row["page_id"], (row["html"] or "").encode()) for row in rows]
    expected = [
        (page_id, data, len(data), hashlib.sha1(data).hexdigest(), "response")
        for page_id, data in payloads
    ]
    actual = values(
        records_df,
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
    )
    assert Counter(actual) == Counter(expected)
    urls = dict(values(records_df, "page_id", "url"))
    assert (urls[20], urls[None]) == (
        "https://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x",
        "about:blank",
    )
    assert len(set(values(warc.read_index(spark, archive_dir), "bundle"))) > 2


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    spark, tmp_path, large_plans
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [page(page_id, large_html) for page_id in [None, *range(100)]] + [
        page(200, small_html),
        page(201, small_html),
    ]
    warc.write_archive(pages(rows), str(tmp_path))
    records = {
        record["page_id"]: record
        for record in collect_dicts(warc.read_archive(spark, str(tmp_path)))
    }
    assert {
        page_id
        for page_id, record in records.items()
        if record["record_type"] == "response"
    } == {99, 200, 201}
    fields = (
        "refers_to",
        "refers_to_record",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    revisits = {
        tuple(records[page_id][name] for name in fields)
        for page_id in [None, *range(99)]
    }
    assert revisits == {
        (99, records[99]["record_id"], None, 1000, records[99]["payload_digest"])
    }


def test_single_record_lookup_skips_other_frames_and_orphan_files(spark, tmp_path):
    archive_dir = str(tmp_path)
    warc.write_archive(
        pages([page(i, generate_text(i)) for i in range(9)]).coalesce(1),
        archive_dir,
        frame_bytes=1,
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Deliberately corrupt the first frame and simulate a partial file left by a lost executor.
    bundle.write_bytes(bundle.read_bytes()[:40] + bytes(8) + bundle.read_bytes()[48:])
    (tmp_path / "bundles" / "lost.warc.zst").write_bytes(b"half written")

    lookup_df = warc.read_index(spark, archive_dir).filter("frame = 5")
    ((record_id, page_id),) = values(lookup_df, "record_id", "page_id")
    fetched_df = warc.read_archive(spark, archive_dir, lookup_df)
    assert collect_as_map(fetched_df, "record_id", "payload") == {
        record_id: generate_text(page_id).encode()
    }
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, archive_dir).collect()


def test_empty_archive_reads_as_empty_and_is_not_overwritten(spark, tmp_path):
    warc.write_archive(pages([]), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archive(pages([]), str(tmp_path))


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    sample = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    duplicates = [page(-i, row["html"]) for i, row in enumerate(sample[:50], start=1)]
    table = pa.Table.from_pylist(sample + duplicates, PAGES)
    pq.write_table(table, tmp_path / "pages.parquet")
    assert values(queries.archived_pages(spark, str(tmp_path))) == fetch_sql_rows(
        comparison_sql.ARCHIVED_PAGES_SQL, pages=table
    )
