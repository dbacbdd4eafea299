"""The bronze layer: append-only, newline-delimited JSON under ``events/year=YYYY/month=MM/day=DD/``."""

import math
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    when,
)

from tallylake.functions.folders import (
    EVENTS_FOLDER,
    partition_day,
    extract_key_prefix,
    in_events_folder,
)
from tallylake.functions.json_values import collection_literal
from tallylake.operators.bronze import LINE_ORDER, filter_partitioned_lines
from tallylake.schemas import (
    PARTITIONED_LINE_SCHEMA,
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    STRING,
    schema,
)
from tallylake.sources.filesystem import literal_pattern
from tallylake.sources.line_files import (
    copy_without_lines,
    file_path,
    path_to_object_key,
    is_plain_or_gzip,
    read_line_files,
    read_files_by_key,
    read_paths,
    stream_line_files,
    write_line_files,
)
from tallylake.sources.table import (
    REWRITTEN_FILE_PREFIX,
    Transform,
    Table,
    empty_dataframe,
    batch_file_pattern,
)
from tallylake.sources.task_files import GZIP_SUFFIX
from tallylake.sources.versions import ConcurrentWriteError, Version

TARGET_FILE_BYTES = 64_000_000

LINES = schema(schema(line=STRING), DAY_PARTITION_SCHEMA)

# Spark limits file size by record count. A pseudonymised transaction is slightly smaller than this.
_BYTES_PER_LINE = 700
_FILES_PER_TASK = 16
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Included in the name of every bronze file this process writes, so it can identify its own files.
_OWN_MARK = uuid.uuid4().hex[:16]

# Silver deduplication keeps the first occurrence in a file, so sort by whichever of these columns are present.
_ORDER_COLUMNS = ("approximateArrivalTimestamp", *LINE_ORDER)


class Bronze(Table):
    """A table with a single ``line`` text column, partitioned by ``year``, ``month`` and ``day``."""

    partition_columns = DAY_PARTITION_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_bytes: int = TARGET_FILE_BYTES,
        gzip: bool = False,
    ):
        super().__init__(spark, path, LINES)
        self._file_bytes = file_bytes
        self._compression = _FAST_GZIP if gzip else {}

    def compressing(self) -> "Bronze":
        """Return this table with gzip output. Lines per file are unchanged, and all readers support both formats."""
        return Bronze(self.spark, self.path, self._file_bytes, gzip=True)

    def generation(self) -> str:
        """Return the parent folder name of ``events/``. It changes on compaction and other rewrites, not on appends.

        The folder is created even when bronze is empty, so it can be watched and registered in the catalog.
        """
        version = self.versions.current()
        if "folder" not in version.notes:
            folder = self.versions.new_folder()
            self.files.create_folder(f"{self.path}/{folder}/{EVENTS_FOLDER}")
            with suppress(ConcurrentWriteError):
                self.versions.publish(version, folder=folder)
            version = self.versions.current()
        return version.notes["folder"]

    def events_folder(self) -> str:
        return f"{self.path}/{self.generation()}/{EVENTS_FOLDER}"

    def days(self) -> list[str]:
        """List the existing day partitions as ``YYYY-MM-DD``."""
        folders = self.files.matching(self.events_folder(), "year=*/month=*/day=*")
        return [
            "-".join(segment.partition("=")[2] for segment in folder.split("/")[-3:])
            for folder in folders
        ]

    def inventory(self) -> DataFrame:
        """Compute ``lineCount``, ``byteCount`` and the number of ``files`` per day partition from the stored data."""
        empty_metadata = struct(lit("").alias("file_name"), lit(0).alias("file_size"))
        metadata = col("_metadata") if self.location() else empty_metadata
        return (
            self.read()
            .groupBy(
                *DAY_PARTITION_COLUMNS,
                metadata["file_name"],
                metadata["file_size"].alias("bytes"),
            )
            .count()
            .groupBy(*DAY_PARTITION_COLUMNS)
            .agg(
                F.sum("count").alias("lineCount"),
                F.sum("bytes").alias("byteCount"),
                count("*").alias("files"),
            )
        )

    def read_numbered(
        self, days: Iterable[str] | None = None, batch: str | None = None
    ) -> DataFrame:
        """Read lines with ``objectKey``, ``lineNo`` and ``writtenAt``, which define silver's deduplication order."""
        return filter_partitioned_lines(
            read_line_files(
                self.spark,
                f"{self.path}/{self.generation()}",
                days,
                batch_file_pattern(batch),
            )
        )

    def read_named(self, files: DataFrame) -> DataFrame:
        """Like ``read_numbered``, but read only the files listed in the ``objectKey`` column of ``files``."""
        return filter_partitioned_lines(
            read_files_by_key(f"{self.path}/{self.generation()}", files)
        )

    def receive(self, lines_df: DataFrame) -> None:
        """Ingest new files from an external writer, given as numbered lines, preserving their object keys."""
        self._add(
            self._write_files(lines_df.filter(in_events_folder("objectKey"))),
            None,
            self._begin(),
        )

    def change_files(self, affected_df: DataFrame, change: Transform) -> None:
        """Rewrite only the files in ``affected_df`` (from ``read_located``), applying ``change`` to numbered lines.

        Each line is written to a new file in the folder of its ``objectKey``. The swap is logged first, so the next
        writer completes it after an interruption. The old files are retained in a folder listed by ``superseded``.
        """
        self._swap_files(
            affected_df,
            lambda paths, source, target: self._write_changed(
                paths, source, target, change
            ),
        )

    def delete_lines(self, deletes_df: DataFrame) -> None:
        """Delete the rows in ``deletes_df`` (from ``read_located``) and any identical lines in the same files.

        Files are swapped as in ``change_files``, but plain and gzip files are rewritten without shuffling their
        remaining lines.
        """
        suffix = when(col("path").endswith(GZIP_SUFFIX), GZIP_SUFFIX).otherwise("")
        streamable_df = deletes_df.filter(is_plain_or_gzip("path"))
        fallback_df = deletes_df.filter(~is_plain_or_gzip("path"))

        def apply_fallback_deletes(lines_df: DataFrame) -> DataFrame:
            return lines_df.join(fallback_df, ["objectKey", "line"], "left_anti")

        def write_replacements(_: list[str], source: str, target: str) -> None:
            copy_without_lines(
                streamable_df,
                source,
                target,
                concat(_rewritten_file_name("path"), suffix),
            )
            if paths := _collect_paths(fallback_df):
                self._write_changed(paths, source, target, apply_fallback_deletes)

        self._swap_files(deletes_df, write_replacements)

    def read_located(self) -> DataFrame:
        """Recursively read every ``line`` under ``events/``, with the ``path`` and ``objectKey`` of its file."""
        self._begin()
        text_df = self.spark.read.option("recursiveFileLookup", True).text(
            self.events_folder(), lineSep="\n"
        )
        lines_df = text_df.select(col("value").alias("line"), file_path().alias("path"))
        return lines_df.withColumn("objectKey", path_to_object_key(col("path")))

    def stream_lines(self) -> DataFrame:
        """Stream lines, reading each file once, oldest first. Each micro-batch still needs ``with_line_numbers``."""
        return filter_partitioned_lines(
            stream_line_files(self.spark, f"{self.path}/{self.generation()}")
        )

    def compact(self, extra_lines_df: DataFrame | None = None) -> None:
        """Compact each day into files near the target size, including any partitioned lines in ``extra_lines_df``.

        Lines are preserved byte for byte, and readers see the old files until all new ones are complete. Compaction
        loses the original file write order, so silver should be up to date beforehand.
        """

        def compact_lines(_: DataFrame) -> DataFrame:
            lines_df = (
                self.read_numbered()
                if self.location()
                else empty_dataframe(self.spark, PARTITIONED_LINE_SCHEMA)
            )
            return self._dealt_into_files(
                lines_df
                if extra_lines_df is None
                else lines_df.unionByName(extra_lines_df)
            )

        self.rewrite(compact_lines, regroup=False)

    def _dealt_into_files(self, lines_df: DataFrame) -> DataFrame:
        """Repartition each day's lines into one task per output file, so a skewed day is written in parallel.

        Only the total size per day is collected to the driver.
        """
        day_sizes = sorted(
            lines_df.groupBy(partition_day())
            .agg(F.sum(octet_length("line") + 1))
            .collect()
        )
        file_ranges, num_files = {}, 0
        for day, size in day_sizes:
            file_ranges[day] = {
                "first": num_files,
                "count": math.ceil(size / self._file_bytes),
            }
            num_files += file_ranges[day]["count"]
        file_range = collection_literal(
            file_ranges, "map<string,struct<first:int,count:int>>"
        )[partition_day()]
        file_id = file_range["first"] + pmod(
            F.hash("objectKey", "lineNo"), file_range["count"]
        )
        # Files for the same day must go to different tasks, but one task can write files for several days.
        min_tasks = math.ceil(
            sum(size for _, size in day_sizes) / (_FILES_PER_TASK * self._file_bytes)
        )
        num_tasks = max(
            min_tasks,
            self.spark.sparkContext.defaultParallelism,
            *(r["count"] for r in file_ranges.values()),
        )
        return lines_df.repartitionById(num_tasks, file_id)

    def _swap_files(
        self, affected_df: DataFrame, write_fn: Callable[[list[str], str, str], None]
    ) -> None:
        """Replace the affected files with the output of ``write_fn(paths, source_folder, staging_folder)``."""
        version = self._begin()
        paths = _collect_paths(affected_df)
        if not paths:
            return
        staging_folder = self._new_tree()
        write_fn(
            paths, f"{self.path}/{self.generation()}", f"{self.path}/{staging_folder}"
        )
        # This process owns the folder of retired files only if it wrote every file being moved there.
        owns_all_files = all(_OWN_MARK in path for path in paths)
        retired = {
            "paths": paths,
            "to": (
                self.versions.new_folder()
                if owns_all_files
                else f"data-{uuid.uuid4().hex}"
            ),
        }
        self.versions.publish(
            version, staged=staging_folder, batch=None, retired=retired
        )
        self._begin()

    def _write_changed(
        self, paths: list[str], source: str, target: str, change: Transform
    ) -> None:
        lines_df = change(read_paths(self.spark, source, paths))
        write_line_files(
            lines_df.withColumn("objectKey", _rewritten_file_name("objectKey")), target
        )

    def _write_files(self, lines_df: DataFrame) -> str:
        folder = self._new_tree()
        write_line_files(lines_df, f"{self.path}/{folder}")
        return folder

    def _new_tree(self) -> str:
        folder = self.versions.new_folder()
        self.files.create_folder(f"{self.path}/{folder}/{EVENTS_FOLDER}")
        return folder

    def _complete(self, version: Version) -> None:
        retired = version.notes.get("retired")
        for path in retired["paths"] if retired else []:
            target = f"{self.path}/{retired['to']}/{path}"
            self.files.create_folder(target.rpartition("/")[0])
            self.files.move(f"{self.path}/{version.notes['folder']}/{path}", target)
        super()._complete(version)

    def _begin(self) -> Version:
        version = super()._begin()
        return (
            self.versions.publish(version, staged=None, retired=None)
            if version.notes.get("retired")
            else version
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *LINES.names, *(name for name in _ORDER_COLUMNS if name in rows.columns)
        )

    def _save(self, rows: DataFrame, folder: str, file_prefix: str) -> None:
        sorted_df = rows.sortWithinPartitions(*rows.drop("line").columns)
        writer = self._writer(
            sorted_df.select(*LINES.names), f"{file_prefix}-{_OWN_MARK}"
        ).options(**self._compression)
        if file_prefix != REWRITTEN_FILE_PREFIX:
            writer = writer.option(
                "maxRecordsPerFile", max(self._file_bytes // _BYTES_PER_LINE, 1)
            )
        writer.text(f"{folder}/{EVENTS_FOLDER}", lineSep="\n")
        if file_prefix == REWRITTEN_FILE_PREFIX and (current_folder := self.location()):
            self._copy_undated(current_folder, folder)

    def _copy_undated(self, source: str, target: str) -> None:
        """Copy unpartitioned files unchanged, since a rewrite reads only the day partitions."""
        names = self.files.children(f"{source}/{EVENTS_FOLDER}")
        if unpartitioned_paths := [
            f"{EVENTS_FOLDER}/{name}" for name in names if not name.startswith("year=")
        ]:
            write_line_files(
                read_paths(self.spark, source, unpartitioned_paths), target
            )

    def _holds_files(self, folder: str) -> bool:
        return super()._holds_files(f"{folder}/{EVENTS_FOLDER}")

    def _load(self, folder: str | None, file_pattern: str) -> DataFrame:
        if folder is None:
            return empty_dataframe(self.spark, LINES)
        events_path = f"{folder}/{EVENTS_FOLDER}"
        # Other writers may have left non-partition folders, which would break Spark's partition discovery.
        year_paths = [
            literal_pattern(path) for path in self.files.matching(events_path, "year=*")
        ]
        reader = self.spark.read.schema(LINES).options(
            basePath=events_path, pathGlobFilter=file_pattern
        )
        return (
            reader.text(year_paths, lineSep="\n")
            if year_paths
            else empty_dataframe(self.spark, LINES)
        )


def _collect_paths(df: DataFrame) -> list[str]:
    return [row.path for row in df.select("path").distinct().collect()]


def _rewritten_file_name(path_column: str) -> Column:
    """Build a unique name, in the same folder, for the rewritten version of the file in ``path_column``."""
    prefix = f"{REWRITTEN_FILE_PREFIX}-{_OWN_MARK}-{uuid.uuid4().hex}-"
    return concat(
        extract_key_prefix(path_column), lit(prefix), md5(path_column), lit(".json")
    )
