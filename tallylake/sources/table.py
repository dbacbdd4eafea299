"""Tables stored as plain Parquet folders, with idempotent appends and atomic rewrites."""

import re
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from tallylake.operators.dedup import last_per_key
from tallylake.operators.sizing import gather_partitions
from tallylake.operators.store_joins import semi_join_stored, anti_join_stored
from tallylake.schemas import BIGINT, BOOLEAN, schema
from tallylake.session import cached, run_with_retries
from tallylake.sources.filesystem import WITHOUT_SIDE_FILES, FileSystem
from tallylake.sources.versions import ConcurrentWriteError, Version, VersionLog

Transform = Callable[[DataFrame], DataFrame]

# File name prefix for rewrites. Appended files are prefixed with their batch name.
REWRITTEN_FILE_PREFIX = "rewritten.part"

# Hex pseudonyms and UUIDs make up most of the data. Snappy cannot compress them; zstd halves their size.
COMPRESSION = "zstd"

_APPEND_ATTEMPTS = 10


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in columns)
        )
        .limit(0)
    )


def batch_name(df: DataFrame, label: str) -> str:
    """Build a batch name from an order-independent checksum of ``df``, so that reruns can be detected."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
    return f"{label}-{count}-{int(checksum or 0) % 2**64:016x}"


def batch_file_pattern(batch: str | None) -> str:
    """Return the glob pattern for a batch's files, or for all files if no batch is given."""
    return f"{_file_prefix(batch)}-*" if batch else "*"


def _file_prefix(batch: str | None) -> str:
    return f"{batch}.part" if batch else "part"


class Table:
    """A versioned table that allows concurrent appends. Other writes raise ``ConcurrentWriteError`` on a conflict.

    Files are never overwritten, so a DataFrame from ``read`` is a snapshot of the table at the time of the call.
    """

    partition_columns: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self.columns = columns
        self.versions = VersionLog(self.files, self.path)

    def location(self) -> str | None:
        """Return the current data folder, or None if the table has no data files."""
        folder = self.versions.current().notes.get("folder")
        return (
            f"{self.path}/{folder}"
            if folder and self._holds_files(f"{self.path}/{folder}")
            else None
        )

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all rows, or only those that ``batch`` appended since the last rewrite."""
        return self._load(self.location(), batch_file_pattern(batch))

    def written_by(self, batch: str) -> Column:
        """Return a boolean column that flags the rows from ``read`` that ``batch`` appended."""
        file_name = col("_metadata.file_name") if self.location() else lit("")
        return file_name.startswith(_file_prefix(batch))

    def has_batch(self, batch: str | None) -> bool:
        """Check whether ``batch`` has been committed. Always False for an unnamed batch."""
        if not batch:
            return False
        self._begin()
        return self.files.exists(self._receipt(batch))

    def append(
        self, df: DataFrame, batch: str | None = None, regroup: bool = True
    ) -> None:
        """Append rows. A named ``batch`` is appended exactly once, regardless of job failures and retries.

        Pass ``regroup=False`` if ``df`` is already partitioned by the table's partition columns.
        """
        if self.has_batch(batch):
            return
        folder = self._write(df, _file_prefix(batch), regroup)
        # The rows do not depend on the table's state, so after a write conflict only the commit needs a retry.
        run_with_retries(
            lambda: self._add(folder, batch, self._begin()),
            on=ConcurrentWriteError,
            attempts=_APPEND_ATTEMPTS,
        )

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> None:
        """Insert the rows whose keys are not yet in the table. ``df`` must be unique on ``keys``."""
        if self.has_batch(batch):
            return
        version = self._begin()
        if self.location() is None:
            folder = self._write(df, _file_prefix(batch))
        else:
            with cached(df):
                folder = self._write(
                    anti_join_stored(df, self.read(), keys), _file_prefix(batch)
                )
        self._add(folder, batch, version)

    def rewrite(
        self,
        transform: Transform,
        batch: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        regroup: bool = True,
        **notes,
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to it, once per named ``batch``.

        If the write fails, or ``check`` raises on the written data, the table is left unchanged. A transform that does
        not shuffle preserves the partitioning, so pass ``regroup=False`` to avoid shuffling the table.
        """
        if self.has_batch(batch):
            return
        version = self._begin()
        folder = self._write(transform(self.read()), REWRITTEN_FILE_PREFIX, regroup)
        if check:
            check(self._written(folder))
        self._complete(
            self.versions.publish(
                version, folder=folder, staged=None, batch=batch, **notes
            )
        )

    def superseded(self) -> list[str]:
        """List the folders that the table no longer uses. They can be removed once no job is reading or writing it."""
        return self.versions.folders_other_than([self._begin().notes.get("folder")])

    def _add(self, folder: str, batch: str | None, version: Version) -> None:
        """Commit a staged folder to the version log, and only then move its files into the table."""
        if "folder" not in version.notes:
            self._complete(
                self.versions.publish(version, folder=folder, batch=batch, writes=1)
            )
            return
        if self.has_batch(batch) or self._written(folder).isEmpty():
            self.files.remove_if_own(f"{self.path}/{folder}")
            self._acknowledge(batch)
        else:
            write_count = version.notes.get("writes", 0) + 1
            self._complete(
                self.versions.publish(
                    version, staged=folder, batch=batch, writes=write_count
                )
            )

    def _begin(self) -> Version:
        """Return the current version, after completing any commit that an interrupted writer left unfinished."""
        version = self.versions.current()
        self._complete(version)
        return version

    def _complete(self, version: Version) -> None:
        staged_folder = version.notes.get("staged")
        if staged_folder and self.files.exists(f"{self.path}/{staged_folder}"):
            self.files.move(
                f"{self.path}/{staged_folder}", f"{self.path}/{version.notes['folder']}"
            )
            self.files.remove_if_own(f"{self.path}/{staged_folder}")
        self._acknowledge(version.notes.get("batch"))

    def _acknowledge(self, batch: str | None) -> None:
        if batch and not self.files.exists(self._receipt(batch)):
            with suppress(FileExistsError):
                self.files.create_text(self._receipt(batch), "")

    def _receipt(self, batch: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", batch, re.ASCII):
            raise ValueError(f"the batch name {batch!r} cannot be part of a file name")
        return f"{self.path}/_batches/{batch}"

    def _write(self, df: DataFrame, file_prefix: str, regroup: bool = True) -> str:
        """Write ``df`` to a new staging folder, not yet visible to readers, and return the folder's name."""
        folder = self.versions.new_folder()
        df = self._as_stored(df)
        if regroup and self.partition_columns:
            df = gather_partitions(df, self.partition_columns)
        self._save(df, f"{self.path}/{folder}", file_prefix)
        return folder

    def _written(self, folder: str) -> DataFrame:
        path = f"{self.path}/{folder}"
        return self._load(path if self._holds_files(path) else None, "*")

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns.names)

    def _save(self, df: DataFrame, folder: str, file_prefix: str) -> None:
        self._writer(df, file_prefix).parquet(folder, compression=COMPRESSION)

    def _writer(self, df: DataFrame, file_prefix: str) -> DataFrameWriter:
        writer = df.write.options(**WITHOUT_SIDE_FILES).partitionBy(
            *self.partition_columns
        )
        return writer.option("mapreduce.output.basename", file_prefix)

    def _holds_files(self, folder: str) -> bool:
        return self.files.has_files(folder)

    def _load(self, folder: str | None, file_pattern: str) -> DataFrame:
        return self._read_parquet(folder, file_pattern, self.columns)

    def _read_parquet(
        self, folder: str | None, file_pattern: str, columns: StructType
    ) -> DataFrame:
        if folder is None:
            return empty_dataframe(self.spark, columns)
        return (
            self.spark.read.schema(columns)
            .option("pathGlobFilter", file_pattern)
            .parquet(folder)
        )


class UpsertTable:
    """A merge-on-read table with one row per key, where the latest row fully replaces earlier ones.

    An upsert only appends to a log, so its cost scales with the batch rather than the table. Reads select the latest
    row per key by ``order``, breaking ties by write order. The log is compacted whenever it has doubled in size.
    """

    WRITES_PER_SIZE_CHECK = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.columns = columns
        self.log = Table(spark, path, schema(columns, writeNo=BIGINT, deleted=BOOLEAN))
        self._keys = list(keys)
        self._order = [*order, "writeNo"]

    def read(self) -> DataFrame:
        return self._current(self.log.read()).select(*self.columns.names)

    def read_matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the current rows that match ``lookup_df`` on ``keys``, which must be all or part of the table's key."""
        if self.log.location() is None:
            return self.read()
        return self._current(semi_join_stored(self.log.read(), lookup_df, keys)).select(
            *self.columns.names
        )

    def read_after(self, batch: str, *previous_columns: str) -> DataFrame:
        """Read the current rows, adding ``inBatch`` (whether ``batch`` wrote the row) and ``replaced``.

        ``replaced`` is a struct of ``previous_columns`` from the key's previous row, if any. A key has at most one row
        per upsert since the last compaction, which discards this history.
        """
        window = Window.partitionBy(*self._keys).orderBy(*map(desc, self._order))
        return (
            self.log.read()
            .withColumn("inBatch", self.log.written_by(batch))
            .withColumn("replaced", lead(struct(*previous_columns)).over(window))
            .withColumn("rank", row_number().over(window))
            .filter((col("rank") == 1) & ~col("deleted"))
            .select(*self.columns.names, "inBatch", "replaced")
        )

    def has_batch(self, batch: str) -> bool:
        return self.log.has_batch(batch)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert rows, which must be unique by key. A row whose optional ``deleted`` column is true deletes its key."""
        is_deleted = col("deleted") if "deleted" in df.columns else lit(False)
        write_no = lit(self.log.versions.current().number + 1).cast("bigint")
        self.log.append(
            df.withColumns({"writeNo": write_no, "deleted": is_deleted}), batch
        )
        notes = self.log.versions.current().notes
        should_check_size = notes.get("writes", 1) % self.WRITES_PER_SIZE_CHECK == 0
        if should_check_size and self._bytes() >= 2 * notes.get("foldedBytes", 0):
            self.fold()

    def fold(self) -> None:
        """Compact the log by dropping superseded and deleted rows."""
        self.log.rewrite(self._current, writes=1)
        self.log.versions.publish(
            self.log.versions.current(), foldedBytes=self._bytes()
        )

    def _bytes(self) -> int:
        location = self.log.location()
        return self.log.files.size(location) if location else 0

    def _current(self, log_df: DataFrame) -> DataFrame:
        if self.log.versions.current().notes.get("writes", 0) > 1:
            log_df = last_per_key(log_df, self._keys, self._order)
        return log_df.filter(~col("deleted"))
