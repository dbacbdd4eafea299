"""Saved queries: named SQL over the catalog's tables, registered as views and materialized as result tables."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from tallylake.operators.gold import GOLD_TABLES, REPORT_ROW_LIMIT, GoldTable
from tallylake.session import run_concurrently
from tallylake.sources.catalog import validate_identifier
from tallylake.sources.lake import Lake
from tallylake.sources.versions import VersionLog

DATABASE_PLACEHOLDER = "{database}"


def build_report_sql(table: GoldTable) -> str:
    """Build the report SQL for a gold table, ordered by day and then by its ranking measure, both descending."""
    order_by = f"day DESC NULLS LAST, {table.ranked_by} DESC NULLS LAST, {table.key} ASC NULLS LAST"
    return (
        f"SELECT row_number() OVER (ORDER BY {order_by}) AS position, * "
        f"FROM (SELECT * FROM {DATABASE_PLACEHOLDER}.gold_{table.name} ORDER BY {order_by} LIMIT {REPORT_ROW_LIMIT})"
    )


GOLD_REPORTS = {table.name: build_report_sql(table) for table in GOLD_TABLES}


def load_saved_queries(
    query_dir: str, names: list[str] | None = None
) -> dict[str, str | None]:
    """Map each name to the contents of ``<name>.sql``, or None if the file is missing. Loads all files by default."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(query_dir).glob("*.sql"))
    }
    return queries if names is None else {name: queries.get(name) for name in names}


def register_reports(
    lake: Lake, queries: Mapping[str, str | None] = GOLD_REPORTS
) -> None:
    """Create the view ``report_<name>`` for each query, substituting ``{database}``. Existing views are unchanged."""
    for name, sql_template in queries.items():
        if not sql_template or not sql_template.strip():
            raise ValueError(f"the saved query {name!r} has no text")
        validate_identifier(name, "saved query")
    database = lake.catalog.database
    lake.catalog.ensure_tables()
    for name, sql_template in queries.items():
        query = sql_template.replace(DATABASE_PLACEHOLDER, database)
        lake.spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.report_{name} AS {query}")


def run_reports(
    lake: Lake, queries: Mapping[str, str | None] = GOLD_REPORTS
) -> dict[str, DataFrame]:
    """Register and run the saved queries. Each result overwrites the previous one under ``results/<name>``."""
    register_reports(lake, queries)

    def materialize_report(name: str) -> DataFrame:
        result_df = lake.catalog.table(f"report_{name}")
        result_table = lake.table(f"results/{name}", result_df.schema)
        result_table.rewrite(lambda _: result_df)
        return result_table.read()

    return dict(
        zip(
            queries,
            run_concurrently(
                lake.spark,
                *(lambda name=name: materialize_report(name) for name in queries),
            ),
        )
    )


def clear_results(lake: Lake) -> None:
    """Truncate all stored results, because they may contain rows that have since been erased."""
    for name in lake.files.children(f"{lake.root}/results"):
        version_log = VersionLog(lake.files, f"{lake.root}/results/{name}")
        version_log.publish(version_log.current(), folder=version_log.new_folder())
