"""Registers the lake's five tables for SQL access in one database of the session catalog.

Each table is a typed view over the stored files. Replacing a view is a single catalog operation, so SQL readers
switch between table versions atomically.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.functions.folders import (
    partition_values_from_day,
    partition_path,
    partition_values_from_key,
)
from tallylake.operators.bronze import list_partition_days
from tallylake.operators.gold import GOLD_TABLES
from tallylake.operators.parsing import typed_fields_sql
from tallylake.schemas import BRONZE_RECORD_SCHEMA, DAY_PARTITION_COLUMNS, SILVER_SCHEMA
from tallylake.sources.bronze import Bronze
from tallylake.sources.gold import GoldStore, gold_schema
from tallylake.sources.silver import Silver

BRONZE_TABLE = "bronze_transactions"
SILVER_TABLE = "silver_transactions"

_BRONZE_FILES_PREFIX = "bronze_files_"
_PARTITIONS_PER_STATEMENT = 500


def validate_identifier(name: str | None, label: str) -> str:
    """Return ``name`` if it is safe as an SQL identifier and folder name; otherwise raise ``ValueError``."""
    if not name or not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"a {label} name of letters, digits and underscores is required"
        )
    return name


class Catalog:
    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        bronze: Bronze,
        silver: Silver,
        gold: GoldStore,
    ):
        self.spark = spark
        self.database = validate_identifier(database, "database")
        self._location = location
        self._bronze = bronze
        self._silver = silver
        self._gold = gold
        self._defined: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def ensure_tables(self) -> None:
        """Create the database and tables if missing, and point each table at the current version of its files."""
        if not self._defined:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_literal(self._location)}"
            )
        self._ensure_bronze()
        self._define(SILVER_TABLE, self._silver_query())
        parts = self._gold.parts()
        for table in GOLD_TABLES:
            selects = [
                f"SELECT {', '.join(table.columns)} FROM {_parquet_table_ref(f'{folder}/goldTable={table.name}')} WHERE {predicate}"
                for folder, predicate in parts
            ]
            self._define(
                f"gold_{table.name}",
                " UNION ALL ".join(selects) or _empty_select_sql(gold_schema(table)),
            )

    def register_days(self, days: Iterable[str]) -> None:
        """Register bronze day partitions, given as ``YYYY-MM-DD``, and refresh the file listing. Idempotent."""
        self._add_partitions(self._ensure_bronze(), list(days))

    def registered_days(self) -> DataFrame:
        """Return ``year``, ``month``, ``day`` and the relative ``location`` of each registered bronze partition."""
        return self._partitions(self._ensure_bronze()).withColumn(
            "location", partition_path()
        )

    def _ensure_bronze(self) -> str:
        """Ensure the bronze view exists and return its backing text table's name. Each rewrite gets a new table."""
        events_path = self._bronze.events_folder()
        backing_table = f"{self.database}.{_BRONZE_FILES_PREFIX}{self._bronze.generation().replace('-', '_')}"
        query = typed_fields_sql(
            backing_table, "line", BRONZE_RECORD_SCHEMA, DAY_PARTITION_COLUMNS
        )
        if self._defined.get(BRONZE_TABLE) == query:
            return backing_table
        existing_tables = self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE '{_BRONZE_FILES_PREFIX}*'"
        ).collect()
        stale_tables = {
            f"{self.database}.{row.tableName}" for row in existing_tables
        } - {backing_table}
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} (line STRING, year STRING, month STRING, day STRING) USING text "
            f"OPTIONS (lineSep '\\n') PARTITIONED BY (year, month, day) LOCATION {_quote_literal(events_path)}"
        )
        for table in stale_tables:
            self._add_partitions(
                backing_table, list_partition_days(self._partitions(table))
            )
        self._define(BRONZE_TABLE, query)
        for table in stale_tables:
            # The table is external, so this drops its catalog entry without deleting its files.
            self.spark.sql(f"DROP TABLE {table}")
        return backing_table

    def _silver_query(self) -> str:
        # Reading directly from a path infers partition values as integers, so restore their leading zeros.
        widths = {"year": 4, "month": 2, "day": 2}
        columns = [
            f"lpad({name}, {widths[name]}, '0') AS {name}" if name in widths else name
            for name in SILVER_SCHEMA.names
        ]
        columns += [field.name for field in self._silver.extra_fields()]
        predicates = {
            f"{self._silver.path}/{part.folder}/rows": part.current_rows
            for part in self._silver.parts()
        }
        selects = [
            f"SELECT * FROM (SELECT {', '.join(columns)} FROM {_parquet_table_ref(folder)}) WHERE {predicate}"
            for folder, predicate in predicates.items()
        ]
        return " UNION ALL ".join(selects) or _empty_select_sql(
            self._silver.read().schema
        )

    def _define(self, name: str, query: str) -> None:
        if self._defined.get(name) != query:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")
            self._defined[name] = query

    def _partitions(self, table: str) -> DataFrame:
        return (
            self.spark.sql(f"SHOW PARTITIONS {table}")
            .withColumns(partition_values_from_key("partition"))
            .drop("partition")
        )

    def _add_partitions(self, table: str, days: list[str]) -> None:
        specs = [
            "PARTITION (year='{year}', month='{month}', day='{day}')".format(
                **partition_values_from_day(day)
            )
            for day in days
        ]
        for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
            batch_specs = " ".join(specs[start : start + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {batch_specs}")
        self.spark.catalog.refreshTable(table)


def _empty_select_sql(table_schema: StructType) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table_schema
    )
    return f"SELECT {null_columns} WHERE false"


def _parquet_table_ref(folder: str) -> str:
    return "parquet.`{}`".format(folder.replace("`", "``"))


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
