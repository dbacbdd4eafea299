"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing the ``bundles`` and a Parquet ``index`` that maps each record id to its bundle,
frame and offset within the frame. Fetching a single record therefore decompresses only one small frame.

Tasks write bundles directly to shared storage, using file names unique to each attempt. Spark commits index entries
only from successful attempts, and all reads go through the index, so orphan files from lost executors are never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import split_batch
from tallylake.llm.seekable_zstd import FrameReader, FrameWriter
from tallylake.operators.skew import lookup
from tallylake.sources.filesystem import FileSystem
from tallylake.sources.scratch import materialize

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_SLICE_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 256 << 20,
    compression_level: int = 3,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record to a new ``archive_dir`` on shared storage.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response, and the others become revisit records that refer to it. Frame and bundle limits are in uncompressed
    bytes, and oversized records are never split. ``date`` is the capture time.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Spaces, control and non-ASCII
    characters in a url are percent-encoded. Null ids rank lowest. Duplicate rows produce duplicate records with the
    same record id. Other columns are ignored, and empty input gives an archive with no bundles.
    """
    filesystem = FileSystem(pages.sparkSession, archive_dir)
    if filesystem.exists(f"{archive_dir}/index"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    bundles_uri = filesystem.qualified(f"{archive_dir}/bundles")
    filesystem.create_folder(bundles_uri)

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    page = struct(
        col("page_id").cast("long").alias("id"), col("url").cast("binary").alias("url")
    ).alias("page")
    # Compare payloads by SHA-256, because the SHA-1 digest stored in the records has known collisions.
    hashed_pages = pages.select(page, payload).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    digests = materialize(
        hashed_pages.select(
            "content", "page", (length("payload") >= min_revisit_bytes).alias("large")
        )
    )
    digest_counts = (
        digests.where("large")
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("rows"))
    )
    originals = materialize(digest_counts.where(col("rows") > 1).drop("rows"))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch(batch, _estimate_row_bytes(batch), _SLICE_BYTES)
        )
        records = (
            _record(**row, date=date) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            yield _write_bundle(
                chain([first_record], records),
                bundles_uri,
                frame_bytes,
                bundle_bytes,
                compression_level,
            )

    joined_pages = lookup(hashed_pages, originals, ["content"], like=digests).select(
        "page", "payload", "original"
    )
    joined_pages.mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read an archive as ``RECORD_SCHEMA`` rows. Given index ``entries``, read only those records and their frames.

    Responses include the ``payload``, whose length and digest are verified. Revisits have a null payload; they report
    the original payload's length and digest, and ``refers_to`` holds the response's page id.
    """
    bundles_uri = FileSystem(spark, archive_dir).qualified(f"{archive_dir}/bundles")
    entries = read_index(spark, archive_dir) if entries is None else entries

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _store(bundles_uri)
        for bundle, bundle_entries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bundle"),
        ):
            with filesystem.open_input_file(f"{path}/{bundle}") as source:
                reader = FrameReader(source)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame_index)
                    records = [
                        _parse_record(
                            content[row["offset"] : row["offset"] + row["length"]]
                        )
                        for row in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # Size partitions by record bytes, not by the much smaller index entries. Each gets a contiguous range of frames.
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // (32 * _SLICE_BYTES), spark.sparkContext.defaultParallelism
    )
    locations = entries.select(
        "bundle", "frame", "offset", "length"
    ).repartitionByRange(num_partitions, "bundle", "frame")
    return locations.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["payload"]).to_numpy() + 512


def _write_bundle(
    records: Iterator[tuple[str, int | None, bytes]],
    bundles_uri: str,
    frame_bytes: int,
    bundle_bytes: int,
    compression_level: int,
) -> pa.RecordBatch:
    """Write records from the iterator until one bundle is full, and return their index entries."""
    (filesystem, path), filename = _store(bundles_uri), f"{uuid.uuid4().hex}.warc.zst"
    entries, total_bytes = [], 0
    with filesystem.open_output_stream(f"{path}/{filename}", compression=None) as sink:
        writer = FrameWriter(sink, frame_bytes, compression_level)
        for record_id, page_id, record in records:
            entries.append(
                (record_id, page_id, filename, *writer.add(record), len(record))
            )
            total_bytes += len(record)
            if total_bytes >= bundle_bytes:
                break
        writer.finish()
    return pa.record_batch(
        [list(column) for column in zip(*entries)], schema=INDEX_SCHEMA
    )


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[str, int | None, bytes]:
    digest = hashlib.sha1(payload).digest()
    is_revisit = original not in (None, page)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return (
        fields["WARC-Record-ID"],
        page["id"],
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE,
    )


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    payload_bytes = int(_fields(http_header)["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), hashlib.sha1(payload).digest()) != (
        payload_bytes,
        digest,
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": payload_bytes,
        "payload_digest": digest.hex(),
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _PLACEHOLDER_URL, safe=punctuation)


def _record_id(page: dict, digest: bytes) -> str:
    name = f"{_target_uri(page)} {page['id']} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
