"""The gold layer: the three daily aggregates, always published together.

A full rebuild writes a new base. An incremental refresh writes only the recomputed days, as a patch that overrides
those days in older folders, so its cost scales with the changed days rather than the size of gold.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.operators.gold import MEASURES, NET_FLOW, SPEND, GoldTable, aggregate_all
from tallylake.operators.skew import join_null_safe
from tallylake.schemas import BIGINT, DATE, STRING, schema
from tallylake.sources.filesystem import FileSystem
from tallylake.sources.silver import Silver
from tallylake.sources.table import COMPRESSION, empty_dataframe
from tallylake.sources.versions import VersionLog

MAX_PATCHES = 8

_STORAGE_SCHEMA = schema(
    accountId=STRING,
    transactionType=STRING,
    day=DATE,
    **dict.fromkeys(MEASURES, BIGINT),
    goldTable=STRING,
)

# A folder and the SQL predicate that selects its non-superseded days.
Part = tuple[str, str]


def gold_schema(table: GoldTable) -> StructType:
    return StructType([_STORAGE_SCHEMA[name] for name in table.columns])


class GoldStore:
    """Versioned storage for the gold tables. Each version records the silver version it was computed from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self.versions = VersionLog(self.files, self.path)

    def is_built(self) -> bool:
        return self.versions.current().number > 0

    def read(self, table: GoldTable) -> DataFrame:
        """Read a gold table. The result is empty until gold is first built."""
        return self._table(self.parts(), table)

    def account_days(self) -> DataFrame:
        """Join the spend and net flow tables from the same version on account and day."""
        join_keys = ["accountId", "day"]
        parts = self.parts()
        return join_null_safe(
            self._table(parts, SPEND), self._table(parts, NET_FLOW), join_keys
        ).select(*join_keys, *MEASURES)

    def parts(self) -> list[Part]:
        """Return the folders and day predicates that make up the current version."""
        return self._parts(self.versions.current().notes)

    def rebuild(self, silver: Silver) -> None:
        """Replace all three tables with aggregates over all of silver."""
        version = self.versions.current()
        silver_version = silver.changes_since(
            version.notes.get("silverVersion", 0)
        ).version
        base_folder = self._write(aggregate_all(silver.transactions()))
        self.versions.publish(
            version, base=base_folder, patches={}, silverVersion=silver_version
        )

    def refresh(self, silver: Silver) -> None:
        """Recompute only the days that changed in silver. The result matches a full rebuild."""
        version = self.versions.current()
        changes = silver.changes_since(version.notes.get("silverVersion", 0))
        if not version.notes or changes.days is None:
            self.rebuild(silver)
            return
        if not changes.days:
            return
        recomputed_df = aggregate_all(silver.transactions(changes.days))
        patches = {
            folder: sorted(set(days) - set(changes.days))
            for folder, days in version.notes["patches"].items()
        }
        patches = {folder: days for folder, days in patches.items() if days}
        # Erased rows must be physically removed, not just filtered out, so unchanged days are copied to a new base.
        if changes.only_inserts and len(patches) < MAX_PATCHES:
            layout = {"patches": patches | {self._write(recomputed_df): changes.days}}
        else:
            unchanged_df = self._union(
                self._parts(version.notes), _STORAGE_SCHEMA
            ).filter(f"NOT {_day_filter_sql(changes.days)}")
            layout = {
                "base": self._write(unchanged_df.unionByName(recomputed_df)),
                "patches": {},
            }
        self.versions.publish(version, silverVersion=changes.version, **layout)

    def superseded(self) -> list[str]:
        """List folders that gold no longer references. They can be deleted once no job is reading or writing gold."""
        metadata = self.versions.current().notes
        return self.versions.folders_other_than(
            [metadata.get("base"), *metadata.get("patches", {})]
        )

    def _write(self, df: DataFrame) -> str:
        folder = self.versions.new_folder()
        writer = df.sortWithinPartitions("goldTable", "day").write.partitionBy(
            "goldTable"
        )
        writer.parquet(f"{self.path}/{folder}", compression=COMPRESSION)
        return folder

    def _parts(self, metadata: dict) -> list[Part]:
        if not metadata:
            return []
        patched_days = [day for days in metadata["patches"].values() for day in days]
        parts = [
            (f"{self.path}/{metadata['base']}", f"NOT {_day_filter_sql(patched_days)}")
        ]
        parts += [
            (f"{self.path}/{folder}", _day_filter_sql(days))
            for folder, days in metadata["patches"].items()
        ]
        return [
            (folder, predicate)
            for folder, predicate in parts
            if self.files.has_files(folder)
        ]

    def _table(self, parts: list[Part], table: GoldTable) -> DataFrame:
        return self._union(
            [
                (f"{folder}/goldTable={table.name}", predicate)
                for folder, predicate in parts
            ],
            gold_schema(table),
        )

    def _union(self, parts: list[Part], table_schema: StructType) -> DataFrame:
        dfs = [
            self.spark.read.schema(table_schema).parquet(folder).filter(predicate)
            for folder, predicate in parts
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_dataframe(self.spark, table_schema)
        )


def _day_filter_sql(days: list[str]) -> str:
    literals = ", ".join(f"DATE '{date.fromisoformat(day)}'" for day in days)
    return f"(day IN ({literals}))" if days else "false"
