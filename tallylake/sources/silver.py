"""The silver layer: transactions deduplicated by id (first write wins) and partitioned by year, month and day.

Silver consists of a few parts, each a folder of immutable Parquet tables: the data (``rows``), an id index (``ids``)
and the load log (``loads``). A merge writes a new part and then commits it to the version log, so merges are atomic
for readers and no file is renamed. Small parts are compacted as they accumulate.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, xxhash64
from pyspark.sql.types import DataType, StructType

from tallylake.functions.dates import parse_date_prefix
from tallylake.functions.folders import (
    partition_values_from_day,
    partition_day,
    in_day_partitions,
)
from tallylake.operators.bronze import ExtraField
from tallylake.operators.dedup import TRANSACTION_KEY, first_per_key
from tallylake.operators.sizing import estimate_size_bytes, gather_partitions, is_small
from tallylake.operators.store_joins import anti_join_stored
from tallylake.schemas import (
    BIGINT,
    BOOLEAN,
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    LOAD_LOG_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    schema,
)
from tallylake.session import cached, run_concurrently
from tallylake.sources.filesystem import WITHOUT_SIDE_FILES, FileSystem
from tallylake.sources.table import COMPRESSION, Transform, empty_dataframe
from tallylake.sources.versions import Version, VersionLog

MAX_PARTS = 6

# A row keeps its bronze partition date even if its event date differs. Those few rows go in a separate partition,
# so that reading by event date can prune partitions and still find them.
_PARTITIONS = ("misfiled", *DAY_PARTITION_COLUMNS)
_IDS = schema(DAY_PARTITION_SCHEMA, idHash=BIGINT, transactionId=STRING)
# Up to this many ids are looked up by their hashes, which lets Parquet skip nearly all pages of the sorted index.
_POINT_LOOKUPS = 1000
_ROW_BYTES_PER_ID_FILE = 16 << 20


@dataclass(frozen=True)
class Changes:
    """Changes to silver up to ``version``. ``days`` lists the changed event dates, or is None if they are unknown."""

    version: int
    days: list[str] | None
    only_inserts: bool


@dataclass(frozen=True)
class Part:
    """Part metadata: its folder, its count of current ``rows``, and the day partitions ``replaced`` by later parts."""

    folder: str
    rows: int
    batch: str | None = None
    replaced: list[str] = field(default_factory=list)

    @property
    def current_rows(self) -> str:
        """A SQL predicate on year, month and day that excludes the replaced partitions."""
        days = ", ".join(f"'{day}'" for day in self.replaced)
        return f"concat_ws('-', year, month, day) NOT IN ({days})" if days else "true"


def collect_event_days(rows: DataFrame) -> list[str]:
    """Collect the distinct event dates (``YYYY-MM-DD``). The result is bounded by the date range, not the row count."""
    return sorted(_count_rows_per_event_day(rows))


class Silver:
    """The silver table. Each version records the days it changed, so gold can catch up after any interruption.

    A write raises ``ConcurrentWriteError`` if another writer commits first, and can then be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self.versions = VersionLog(self.files, self.path)

    def parts(self) -> list[Part]:
        """Return the non-empty parts of the current version."""
        return [part for part in _parts(self.versions.current()) if part.rows]

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all rows, or only those inserted by ``batch``. A batch is identifiable until its part is compacted."""
        version = self.versions.current()
        return self._rows(
            version, [part for part in _parts(version) if batch in (None, part.batch)]
        )

    def read_after(self, batch: str) -> DataFrame:
        """Read all rows, with an ``inserted`` column that flags those inserted by ``batch``."""
        version = self.versions.current()
        existing, inserted = (
            [part for part in _parts(version) if (part.batch == batch) == in_batch]
            for in_batch in (False, True)
        )
        existing = self._rows(version, existing)
        inserted = self._rows(version, inserted)
        return existing.withColumn("inserted", lit(False)).union(
            inserted.withColumn("inserted", lit(True))
        )

    def transactions(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the rows for gold, with the event date as ``day``, optionally filtered to the dates in ``days``."""
        version = self.versions.current()
        rows = self._union(_parts(version), "rows", _stored_schema(version))
        if days is not None:
            rows = rows.filter(col("misfiled") | in_day_partitions(days)).filter(
                substring("occurredAt", 1, 10).isin(days)
            )
        return rows.drop(*_PARTITIONS).withColumn(
            "day", parse_date_prefix("occurredAt")
        )

    def load_log(self) -> DataFrame:
        """Read the load log. Each entry is committed atomically with the rows that it counts."""
        return self._loads(_parts(self.versions.current())) or empty_dataframe(
            self.spark, LOAD_LOG_SCHEMA
        )

    def merge(
        self, rows: DataFrame, order: Sequence[str], log: Transform | None = None
    ) -> None:
        """Deduplicate by id, keeping the first row by ``order``, and insert the ids not yet in any partition."""
        self.insert(first_per_key(rows, TRANSACTION_KEY, order), log=log)

    def insert(
        self,
        rows: DataFrame,
        batch: str | None = None,
        log: Transform | None = None,
        regroup: bool = True,
    ) -> None:
        """Merge rows that are already deduplicated by id. Existing rows never change, so a rerun inserts nothing.

        ``log`` transforms the inserted rows into load log entries. Pass ``regroup=False`` if the rows are already
        partitioned by day: an initial load without a log then avoids both caching and a shuffle.
        """
        self._join_small_parts()
        version = self.versions.current()
        missing_fields = [
            extra_field
            for extra_field in _extra_fields(version)
            if extra_field.name not in rows.columns
        ]
        rows = rows.withColumns(
            {
                extra_field.name: lit(None).cast(extra_field.type)
                for extra_field in missing_fields
            }
        )
        has_rows = any(part.rows for part in _parts(version))
        if not (has_rows or log or regroup):
            self._fill(version, rows, batch)
            return
        with ExitStack() as stack:
            new_df = rows if log else rows.select(*_columns(version))
            if has_rows:
                new_df = anti_join_stored(
                    stack.enter_context(cached(new_df)),
                    self._ids_like(new_df, version),
                    TRANSACTION_KEY,
                )
            stack.callback(new_df.persist().unpersist)
            counts_by_day = _count_rows_per_event_day(new_df)
            loads = log and log(new_df)
            if counts_by_day or loads and not loads.isEmpty():
                part = Part(
                    self.versions.new_folder(), sum(counts_by_day.values()), batch
                )
                output_df = new_df.select(*_columns(version))
                run_concurrently(
                    self.spark,
                    lambda: self._write_rows(output_df, part.folder),
                    lambda: self._write_ids(output_df, part.folder),
                    lambda: self._write_loads(loads, part.folder),
                )
                self._publish(
                    version,
                    [*_parts(version), part],
                    sorted(counts_by_day),
                    onlyInserts=True,
                )

    def rewrite(
        self,
        change: Transform,
        check: Callable[[DataFrame], None] | None = None,
        regroup: bool = True,
        changed_days: list[str] | None = None,
        folders: Sequence[str] | None = None,
        **notes,
    ) -> None:
        """Replace the rows with ``change(rows)``, only in the day partitions ``folders`` (``YYYY-MM-DD``) if given.

        If the write fails, or ``check`` raises on the written data, silver is left unchanged. Pass ``regroup=False``
        if the change does not shuffle. By passing ``changed_days``, the caller guarantees that gold remains valid for
        all other days.
        """
        version = self.versions.current()
        parts = _parts(version)
        updated_version = replace(version, notes=version.notes | notes)
        rows = self._rows(version, parts)
        if folders is None:
            retained_parts = []
            part = self._rewritten(
                updated_version, change(rows), self._loads(parts), regroup
            )
        else:
            retained_parts = [
                self._without_days(existing_part, folders) for existing_part in parts
            ]
            part = self._rewritten(
                updated_version,
                change(rows.filter(in_day_partitions(folders))),
                None,
                regroup,
            )
        if check:
            check(self._rows(updated_version, [part]))
        self._publish(
            version, [*retained_parts, part], changed_days, onlyInserts=False, **notes
        )

    def compact(self) -> None:
        """Compact all parts into one, leaving a few large files per day."""
        self._join_parts(self.versions.current(), first=0)

    def changes_since(self, number: int) -> Changes:
        latest = self.versions.current().number
        notes = [
            self.versions.get(version_number).notes
            for version_number in range(number + 1, latest + 1)
        ]
        days_per_version = [note["changedDays"] for note in notes]
        days = (
            None if None in days_per_version else sorted(set().union(*days_per_version))
        )
        return Changes(
            latest, days, only_inserts=all(note["onlyInserts"] for note in notes)
        )

    def extra_fields(self) -> list[ExtraField]:
        """Return the fields that were added to the base schema."""
        return _extra_fields(self.versions.current())

    def add_columns(
        self, fields: Sequence[ExtraField], backfill: Transform, regroup: bool = True
    ) -> None:
        """Rewrite the rows with ``backfill``, which adds the columns. The schema and data are committed atomically."""
        extra_fields = [
            asdict(extra_field) for extra_field in [*self.extra_fields(), *fields]
        ]
        self.rewrite(
            backfill, regroup=regroup, changed_days=[], extraFields=extra_fields
        )

    def superseded(self) -> list[str]:
        """List the folders that silver no longer uses. They can be removed once no job is reading or writing it."""
        parts = _parts(self.versions.current())
        unused_folders = self.versions.folders_other_than(part.folder for part in parts)
        for part in parts:
            for day in part.replaced:
                pattern = "*/year={year}/month={month}/day={day}".format(
                    **partition_values_from_day(day)
                )
                unused_folders += self.files.matching(
                    f"{self.path}/{part.folder}/rows", pattern
                )
        return unused_folders

    def _fill(self, version: Version, rows: DataFrame, batch: str | None) -> None:
        """Write the initial load in a single pass. Its ids and event dates are read back from the written files."""
        part = replace(self._rewritten(version, rows, None, regroup=False), batch=batch)
        if part.rows:
            self._publish(
                version,
                [*_parts(version), part],
                collect_event_days(self._rows(version, [part])),
                onlyInserts=True,
            )
        else:
            self.files.remove_if_own(f"{self.path}/{part.folder}")

    def _ids_like(self, rows: DataFrame, version: Version) -> DataFrame:
        """Return a superset of the stored ids that occur in ``rows``, using the id index instead of the data files."""
        ids = self._union(_parts(version), "ids", _IDS)
        if is_small(ids) or rows.count() > _POINT_LOOKUPS:
            return ids
        return ids.filter(
            col("idHash").isin([row[0] for row in rows.select(_id_hash()).collect()])
        )

    def _join_small_parts(self) -> None:
        """At ``MAX_PARTS``, compact the newest parts, stopping at a much larger one to limit write amplification."""
        version = self.versions.current()
        row_counts = [part.rows for part in _parts(version)]
        if len(row_counts) >= MAX_PARTS:
            first = MAX_PARTS - 2
            while first and row_counts[first - 1] <= sum(row_counts[first:]):
                first -= 1
            self._join_parts(version, first)

    def _join_parts(self, version: Version, first: int) -> None:
        parts = _parts(version)
        compacted_part = self._rewritten(
            version, self._rows(version, parts[first:]), self._loads(parts[first:])
        )
        self._publish(
            version, [*parts[:first], compacted_part], changed_days=[], onlyInserts=True
        )

    def _without_days(self, part: Part, days: Sequence[str]) -> Part:
        part = replace(part, replaced=sorted({*part.replaced, *days}))
        return replace(part, rows=self._union([part], "ids", _IDS).count())

    def _rewritten(
        self,
        version: Version,
        rows: DataFrame,
        loads: DataFrame | None,
        regroup: bool = True,
    ) -> Part:
        folder = self.versions.new_folder()
        self._write_rows(rows.select(*_columns(version)), folder, regroup)
        written_df = self.spark.read.schema(_stored_schema(version)).parquet(
            f"{self.path}/{folder}/rows"
        )
        run_concurrently(
            self.spark,
            lambda: self._write_ids(written_df, folder),
            lambda: self._write_loads(loads, folder),
        )
        return Part(
            folder,
            self.spark.read.schema(_IDS).parquet(f"{self.path}/{folder}/ids").count(),
        )

    def _write_rows(self, rows: DataFrame, folder: str, regroup: bool = True) -> None:
        rows = rows.withColumn(
            "misfiled", ~col("occurredAt").startswith(partition_day())
        )
        writer = (
            gather_partitions(rows, _PARTITIONS) if regroup else rows
        ).write.options(**WITHOUT_SIDE_FILES)
        writer.partitionBy(*_PARTITIONS).parquet(
            f"{self.path}/{folder}/rows", compression=COMPRESSION
        )

    def _write_ids(self, rows: DataFrame, folder: str) -> None:
        ids = rows.withColumn("idHash", _id_hash()).select(*_IDS.names)
        # For a large part, coalescing produces well-sized index files without a shuffle.
        num_files = min(estimate_size_bytes(rows) // _ROW_BYTES_PER_ID_FILE, 2**31 - 1)
        ids = ids.coalesce(num_files) if num_files else ids.hint("rebalance")
        ids.sortWithinPartitions("idHash").write.parquet(
            f"{self.path}/{folder}/ids", compression=COMPRESSION
        )

    def _write_loads(self, loads: DataFrame | None, folder: str) -> None:
        if loads:
            loads.select(*LOAD_LOG_SCHEMA.names).write.parquet(
                f"{self.path}/{folder}/loads", compression=COMPRESSION
            )

    def _publish(
        self,
        version: Version,
        parts: list[Part],
        changed_days: list[str] | None,
        **notes,
    ) -> None:
        self.versions.publish(
            version, parts=list(map(asdict, parts)), changedDays=changed_days, **notes
        )

    def _rows(self, version: Version, parts: list[Part]) -> DataFrame:
        return self._union(parts, "rows", _stored_schema(version)).select(
            *_columns(version)
        )

    def _loads(self, parts: list[Part]) -> DataFrame | None:
        folders = self.files.existing(
            f"{self.path}/{part.folder}/loads" for part in parts
        )
        return (
            self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(*folders)
            if folders
            else None
        )

    def _union(self, parts: list[Part], table: str, columns: StructType) -> DataFrame:
        dfs = [
            self.spark.read.schema(columns)
            .parquet(f"{self.path}/{part.folder}/{table}")
            .filter(part.current_rows)
            for part in parts
            if part.rows
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_dataframe(self.spark, columns)
        )


def _parts(version: Version) -> list[Part]:
    return [Part(**part) for part in version.notes["parts"]] if version.number else []


def _extra_fields(version: Version) -> list[ExtraField]:
    return [
        ExtraField(**field_spec) for field_spec in version.notes.get("extraFields", [])
    ]


def _columns(version: Version) -> list[str]:
    return [
        *SILVER_SCHEMA.names,
        *(extra_field.name for extra_field in _extra_fields(version)),
    ]


def _stored_schema(version: Version) -> StructType:
    return schema(
        SILVER_SCHEMA,
        misfiled=BOOLEAN,
        **{
            extra_field.name: DataType.fromDDL(extra_field.type)
            for extra_field in _extra_fields(version)
        },
    )


def _id_hash() -> Column:
    return xxhash64(*TRANSACTION_KEY)


def _count_rows_per_event_day(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(substring("occurredAt", 1, 10)).count().collect())
