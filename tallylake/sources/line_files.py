"""Read and write newline-delimited JSON files as rows of ``objectKey``, ``lineNo``, ``writtenAt`` and ``line``.

The readers work on any folder that has an ``events/`` tree, whether this library or a delivery service wrote it. They
read line by line, so a large file is split across many tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    size,
    split,
    substring_index,
    timestamp_millis,
    transform,
    unhex,
    url_decode,
    when,
)

from tallylake.functions.folders import EVENTS_FOLDER, day_folder, in_events_folder
from tallylake.functions.text import ColumnOrName, to_column
from tallylake.operators.sizing import get_max_batch_bytes, gather_partitions
from tallylake.schemas import (
    PARTITIONED_LINE_SCHEMA,
    DAY_PARTITION_COLUMNS,
    INPUT_SCHEMAS,
)
from tallylake.session import with_defaults
from tallylake.sources.filesystem import FileSystem, literal_pattern
from tallylake.sources.scratch import materialize
from tallylake.sources.task_files import TaskFiles

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# A file requested by key is not worth splitting up to this size, so the task that looks it up also reads it.
_SMALL_FILE_BYTES = 8 << 20
_BATCH_BYTES = 4 << 20
_FILE_LINE_SCHEMA = "path string, lineNo bigint, writtenMillis bigint, line binary"
_FILE_LINE_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "lineNo": pa.int64(),
        "writtenMillis": pa.int64(),
        "line": pa.binary(),
    }
)

# Names that are safe for every file system and for Spark's reader. Other names are hex-encoded with a tilde prefix.
_PLAIN_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 _+%=.-]{0,200}\z"
_ESCAPED_NAME_PATTERN = r"\A~((?:[0-9A-F]{2})*)(?:\.json)?\z"
_HIDDEN_FILE_PATTERN = r"(/[._][^/]*|\._COPYING_)\z"
_OTHER_CODECS_PATTERN = (
    r"(?i:\.(bz2|deflate|gzip|lz4|lzo|snappy|zstd?))\z|\.(GZ|Gz|gZ)\z"
)


def read_line_files(
    spark: SparkSession,
    folder: str,
    days: Iterable[str] | None = None,
    file_pattern: str = "*",
) -> DataFrame:
    """Read the lines of the files under ``<folder>/events/``, listing only ``days`` (``YYYY-MM-DD``) if given."""
    paths = [EVENTS_FOLDER] if days is None else map(day_folder, days)
    return read_paths(spark, folder, paths, file_pattern)


def read_files_by_key(folder: str, keys_df: DataFrame) -> DataFrame:
    """Read the files named in the ``objectKey`` column, skipping missing files and listing no other paths.

    Tasks look up the files and read the small ones directly, once each. Only the paths of files that need Spark's
    reader, such as large files or those with other codecs, are collected to the driver. If Arrow cannot access the
    folder, all paths are collected.
    """
    spark = keys_df.sparkSession
    folder = FileSystem(keys_df.sparkSession, folder).qualified(folder)
    event_keys = (
        keys_df.filter(in_events_folder("objectKey")).select("objectKey").distinct()
    )
    # A key that could allow path traversal, or refer to a whole folder, is only looked up in its escaped form.
    is_unsafe = col("objectKey").rlike(
        r"/\.{0,2}(/|\z)|[:\x00]|/(year|month|day)=[0-9]+\z"
    )
    unescaped_path = when(~is_unsafe, col("objectKey"))
    paths = event_keys.select(
        explode(array(unescaped_path, _object_key_to_path("objectKey"))).alias("path")
    ).dropna()
    paths = _repartition_by_file(paths, "path").distinct()
    if not TaskFiles.can_reach(folder):
        return read_paths(spark, folder, (row.path for row in paths.collect()))
    scanned_df = materialize(_read_small_files(folder, paths))
    lines = scanned_df.filter(col("lineNo").isNotNull()).drop("unreadPath")
    unread_paths = [
        row.unreadPath
        for row in scanned_df.filter(col("unreadPath").isNotNull())
        .select("unreadPath")
        .collect()
    ]
    return (
        lines.unionByName(read_paths(spark, folder, unread_paths))
        if unread_paths
        else lines
    )


def read_paths(
    spark: SparkSession, folder: str, paths: Iterable[str], file_pattern: str = "*"
) -> DataFrame:
    """Read lines from the files and folders at ``paths``, relative to ``folder``, skipping missing paths."""
    existing_paths = FileSystem(spark, folder).existing(
        f"{folder}/{path}" for path in paths
    )
    reader = spark.read.options(
        **_TEXT_READ_OPTIONS, pathGlobFilter=file_pattern
    ).format("text")
    # Cap the listing parallelism, or Spark would start one task per path.
    with with_defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        text_df = reader.load(list(map(literal_pattern, existing_paths)))
    return with_line_numbers(_with_file_metadata(text_df)).select(
        *INPUT_SCHEMAS["bronze_lines"].names
    )


def stream_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each file once, oldest first, in size-limited micro-batches. Apply ``with_line_numbers`` to each batch."""
    reader = spark.readStream.options(
        **_TEXT_READ_OPTIONS, maxBytesPerTrigger=get_max_batch_bytes(spark)
    )
    return _with_file_metadata(reader.format("text").load(f"{folder}/{EVENTS_FOLDER}"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``lineNo`` if it is missing: the line's position in its file split plus the line count of earlier splits.

    The lines are materialized with their positions, so each file is scanned once however often the result is read.
    """
    if "lineNo" in lines.columns:
        return lines
    split_keys = ["objectKey", "splitStart"]
    scanned_df = materialize(lines.withColumn("place", monotonically_increasing_id()))
    split_stats = scanned_df.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("objectKey").orderBy("splitStart")
    ) - col("last")
    joined_df = scanned_df.join(
        materialize(split_stats.select(*split_keys, offset.alias("shift"))), split_keys
    )
    return joined_df.withColumn("lineNo", col("place") + col("shift")).drop(
        "splitStart", "place", "shift"
    )


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write one file per ``objectKey`` with its lines ordered by ``lineNo``, as a delivery service does.

    Spark's writer cannot set exact file names, so the tasks stream the files out directly. Each file is written
    atomically, and task retries are idempotent. A line feed within a line is replaced with a carriage return, which
    JSON treats the same way.
    """
    folder = FileSystem(lines.sparkSession, folder).qualified(folder)

    def write_partition(batches: Iterator) -> Iterator:
        fs = TaskFiles(folder)
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        rows = (row for paths, texts in columns for row in zip(paths, texts))
        for path, file_rows in groupby(rows, itemgetter(0)):
            fs.write_lines(path, map(itemgetter(1), file_rows))
        yield from ()

    line = replace("line", lit("\n"), lit("\r")).cast("binary").alias("line")
    sorted_df = _repartition_by_file(lines, "objectKey").sortWithinPartitions(
        "objectKey", "lineNo"
    )
    sorted_df.select(_object_key_to_path("objectKey").alias("path"), line).mapInArrow(
        write_partition, "path string"
    ).collect()


def copy_without_lines(
    excluded_lines: DataFrame, source: str, target: str, new_path: Column
) -> None:
    """Copy each file whose ``path`` is in ``excluded_lines`` to ``new_path``, omitting each ``line`` listed for it.

    Only digests of the excluded lines are shuffled. The remaining lines stream through one task per file, unparsed and
    in order. The files must satisfy ``is_plain_or_gzip``. The job fails if an excluded line is missing from its file.
    """
    source, target = (
        FileSystem(excluded_lines.sparkSession, folder).qualified(folder)
        for folder in (source, target)
    )

    def filter_lines(lines: Iterator[bytes], digests: set[bytes]) -> Iterator[bytes]:
        matched_digests = set()
        for line in lines:
            if (digest := hashlib.sha256(line).digest()) in digests:
                matched_digests.add(digest)
            else:
                yield line
        if matched_digests != digests:
            raise ValueError(
                "a file does not hold all the lines that were to be deleted from it"
            )

    def copy_files(batches: Iterator) -> Iterator:
        source_fs = TaskFiles(source)
        target_fs = TaskFiles(target)
        for path, target_path, digests in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            target_fs.write_lines(
                target_path.as_py(),
                filter_lines(source_fs.read_lines(path.as_py()), set(digests.as_py())),
            )
        yield from ()

    digests_df = _repartition_by_file(
        excluded_lines.select("path", unhex(sha2("line", 256)).alias("digest")), "path"
    )
    digests_by_file = digests_df.groupBy("path").agg(
        collect_set("digest").alias("digests")
    )
    digests_by_file.select("path", new_path.alias("newPath"), "digests").mapInArrow(
        copy_files, "path string"
    ).collect()


def is_plain_or_gzip(path: ColumnOrName) -> Column:
    """Check whether a task can stream the file directly (uncompressed or ``.gz``). Other codecs need Spark's reader."""
    return ~to_column(path).rlike(_OTHER_CODECS_PATTERN)


def write_archive(lines: DataFrame, folder: str) -> None:
    """Archive lines into a few JSON Lines files per day partition, recording each line's source location.

    Unlike compaction, this preserves the write order, so silver can be rebuilt exactly from an archive.
    """
    partitioned_df = gather_partitions(
        lines.select(*PARTITIONED_LINE_SCHEMA.names), DAY_PARTITION_COLUMNS
    )
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
    partitioned_df.write.partitionBy(*DAY_PARTITION_COLUMNS).json(
        f"{folder}/{EVENTS_FOLDER}", timestampFormat=timestamp_format
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PARTITIONED_LINE_SCHEMA).json(
        f"{folder}/{EVENTS_FOLDER}", mode="FAILFAST"
    )


def file_path() -> Column:
    """Return the path of a scanned row's source file, starting at ``events/``."""
    # Spark reports URI-encoded paths with literal plus signs, which url_decode would turn into spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return concat(
        lit(f"{EVENTS_FOLDER}/"), substring_index(path, f"/{EVENTS_FOLDER}/", -1)
    )


def path_to_object_key(path: Column) -> Column:
    """Convert a file path to its object key by decoding any escaped segments."""

    def unescape_segment(segment: Column) -> Column:
        unescaped = unhex(regexp_extract(segment, _ESCAPED_NAME_PATTERN, 1)).cast(
            "string"
        )
        return when(segment.rlike(_ESCAPED_NAME_PATTERN), unescaped).otherwise(segment)

    return when(
        path.contains("/~"),
        array_join(transform(split(path, "/"), unescape_segment), "/"),
    ).otherwise(path)


def _read_small_files(folder: str, paths: DataFrame) -> DataFrame:
    """Return the numbered lines of files that tasks can read, plus one ``unreadPath`` row per other existing file."""

    def iter_rows(batches: Iterator) -> Iterator[tuple]:
        fs = TaskFiles(folder)
        for path, is_streamable in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            if (file_info := fs.find(path)) is None:
                continue
            if is_streamable and file_info.size <= _SMALL_FILE_BYTES:
                mtime_ms = file_info.mtime_ns // 1_000_000
                yield from (
                    (path, line_no, mtime_ms, line)
                    for line_no, line in enumerate(fs.read_lines(path), 1)
                )
            else:
                yield path, None, None, b""

    def read_partition(batches: Iterator) -> Iterator:
        rows, buffered_bytes = [], 0
        for row in iter_rows(batches):
            rows.append(row)
            buffered_bytes += len(row[0]) + len(row[-1])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, _FILE_LINE_ARROW_TYPE)
                )
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, _FILE_LINE_ARROW_TYPE)
            )

    path = col("path")
    streamable = is_plain_or_gzip(path) & ~path.rlike(_HIDDEN_FILE_PATTERN)
    scanned_df = paths.select(path, streamable.alias("ordinary")).mapInArrow(
        read_partition, _FILE_LINE_SCHEMA
    )
    return scanned_df.select(
        path_to_object_key(path).alias("objectKey"),
        "lineNo",
        timestamp_millis("writtenMillis").alias("writtenAt"),
        col("line").cast("string"),
        when(col("lineNo").isNull(), path).alias("unreadPath"),
    )


def _repartition_by_file(df: DataFrame, file_column: str) -> DataFrame:
    # An explicit partition count stops Spark from coalescing partitions by size, since the cost here is per file.
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), file_column
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        path_to_object_key(file_path()).alias("objectKey"),
        col("_metadata.file_modification_time").alias("writtenAt"),
        col("_metadata.file_block_start").alias("splitStart"),
        col("value").alias("line"),
    )


def _object_key_to_path(key: ColumnOrName) -> Column:
    segments = split(key, "/")

    def escape_segment(segment: Column, index: Column) -> Column:
        is_file = index == size(segments) - 1
        matches_layout = (segment.endswith(".json") == is_file) & (
            (segment == EVENTS_FOLDER) == (index == 0)
        )
        escaped = concat(lit("~"), F.hex(segment), when(is_file, ".json").otherwise(""))
        return when(
            segment.rlike(_PLAIN_NAME_PATTERN) & matches_layout, segment
        ).otherwise(escaped)

    return array_join(transform(segments, escape_segment), "/")
