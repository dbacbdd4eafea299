"""Access to all of a lake's tables, stored under a single root folder."""

import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from tallylake import schemas
from tallylake.operators.dedup import TRANSACTION_KEY
from tallylake.sources.bronze import Bronze
from tallylake.sources.catalog import Catalog, validate_identifier
from tallylake.sources.filesystem import FileSystem
from tallylake.sources.gold import GoldStore
from tallylake.sources.silver import Silver
from tallylake.sources.table import Table, UpsertTable

RAW_TABLE = "raw_transactions"


class Lake:
    """Entry point to the lake's tables. Each is created lazily on first write and reads as empty until then.

    All plaintext PII is stored under ``restricted/``, so a single access policy covers it. If ``database`` is set,
    the jobs also keep bronze, silver and gold registered in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        raw_table: str = RAW_TABLE,
    ):
        if not root:
            raise ValueError("a root folder is required")
        self.spark = spark
        self.files = FileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))
        self._database = (
            None if database is None else validate_identifier(database, "database")
        )
        self._raw_table = validate_identifier(raw_table, "raw table")
        self._syncing = threading.Lock()

    @cached_property
    def messages(self) -> Table:
        return self.table("restricted/messages", schemas.MESSAGE_SCHEMA)

    @cached_property
    def raw(self) -> UpsertTable:
        return self.upsert_table(
            f"restricted/raw/{self._raw_table}",
            schemas.RAW_ITEM_SCHEMA,
            TRANSACTION_KEY,
            order=["queueSeq"],
        )

    @cached_property
    def rejected_payloads(self) -> Table:
        return self.table(
            "restricted/rejected_payloads", schemas.REJECTED_PAYLOAD_SCHEMA
        )

    @cached_property
    def dead_letters(self) -> Table:
        return self.table("restricted/dead_letters", schemas.DEAD_LETTER_SCHEMA)

    @cached_property
    def errors(self) -> Table:
        return self.table("restricted/errors", schemas.DELIVERY_ERROR_SCHEMA)

    @cached_property
    def quarantined_lines(self) -> Table:
        return self.table(
            "restricted/quarantined_lines", schemas.QUARANTINED_LINE_SCHEMA
        )

    @cached_property
    def imported_identifiers(self) -> Table:
        """Plaintext identifiers of imported duplicates not retained in the raw store. Required for key rotation."""
        return self.table(
            "restricted/imported_identifiers", schemas.IMPORTED_IDENTIFIER_SCHEMA
        )

    @cached_property
    def arrivals(self) -> Table:
        """Arrival order of bronze lines, keyed by digest. Files alone cannot order duplicates across day partitions."""
        return self.table("audit/arrivals", schemas.ARRIVAL_SCHEMA)

    @cached_property
    def bronze(self) -> Bronze:
        return Bronze(self.spark, f"{self.root}/bronze")

    @cached_property
    def silver(self) -> Silver:
        return Silver(self.spark, f"{self.root}/silver")

    @cached_property
    def gold(self) -> GoldStore:
        return GoldStore(self.spark, f"{self.root}/gold")

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(
            self.spark,
            self._database,
            f"{self.root}/catalog",
            self.bronze,
            self.silver,
            self.gold,
        )

    def table(self, name: str, table_schema: StructType) -> Table:
        return Table(self.spark, f"{self.root}/{name}", table_schema)

    def upsert_table(
        self,
        name: str,
        table_schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.root}/{name}", table_schema, keys, order)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is inside the lake, so offsets and state move with the tables."""
        return f"{self.root}/restricted/checkpoints/{stream_name}"

    def sync_catalog(self, bronze_days: Sequence[str] = ()) -> None:
        """Create or update the SQL tables and register ``bronze_days``. No-op if no database is configured."""
        if self._database is None:
            return
        with self._syncing:
            self.catalog.ensure_tables()
            if bronze_days:
                self.catalog.register_days(bronze_days)

    def superseded(self) -> list[str]:
        """List folders left by old table versions and failed writes. They can be deleted while no job is running."""
        log_paths = [
            path
            for depth in (1, 2, 3)
            for path in self.files.matching(self.root, "*/" * depth + "_versions")
        ]
        table_paths = (log_path.removesuffix("/_versions") for log_path in log_paths)
        layers = {layer.path: layer for layer in (self.bronze, self.silver, self.gold)}
        tables = (
            layers.get(path) or Table(self.spark, path, StructType())
            for path in table_paths
        )
        return [folder for table in tables for folder in table.superseded()]

    def refusals(self) -> DataFrame:
        """Return all rejected records with the rejecting ``stage``, source ``position``, ``reason`` and ``content``."""

        def read_rejected(
            table: Table, stage, position, content_column: str
        ) -> DataFrame:
            position = concat_ws(":", *position).alias("position")
            return table.read().select(
                stage.alias("stage"),
                position,
                "reason",
                col(content_column).alias("content"),
            )

        return (
            read_rejected(self.rejected_payloads, lit("publish"), ["requestId"], "body")
            .union(read_rejected(self.dead_letters, col("queue"), ["seq"], "body"))
            .union(read_rejected(self.errors, lit("bronze"), ["recordId"], "data"))
            .union(
                read_rejected(
                    self.quarantined_lines,
                    lit("silver"),
                    ["objectKey", "lineNo"],
                    "line",
                )
            )
        )
