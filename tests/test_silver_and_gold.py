"""Tests for silver merges, gold refreshes and their SQL tables. Malformed inputs are synthetic."""

from datetime import date

import pytest

from tallylake import Lake
from tallylake.operators.bronze import filter_partitioned_lines, get_valid_lines
from tallylake.operators.gold import GOLD_TABLES, SPEND, aggregate, get_top_rows
from tallylake.plans.dashboard import (
    GOLD_REPORTS,
    load_saved_queries,
    register_reports,
    run_reports,
)
from tallylake.plans.schema_evolution import add_silver_columns
from tallylake.sources import gold
from tallylake.sources.catalog import BRONZE_TABLE
from tallylake.sources.gold import gold_schema
from tallylake.sources.silver import MAX_PARTS
from tests.support import (
    make_file_lines,
    frame,
    local_path,
    object_key,
    read_silver_files,
    transaction,
    values,
)


def make_dated_lines(*files: list[dict]):
    return filter_partitioned_lines(
        frame("bronze_lines", [line for file in files for line in file])
    )


def assert_gold_matches_silver(lake: Lake) -> None:
    for table in GOLD_TABLES:
        assert values(lake.gold.read(table)) == values(
            aggregate(lake.silver.transactions(), table)
        )


def test_merges_limit_files_per_partition_and_deduplicate_without_reading_them(
    lake, large_plans
):
    def insert(*ids: str) -> None:
        lake.silver.insert(
            get_valid_lines(
                make_dated_lines(
                    make_file_lines(object_key("2024-03-15"), *map(transaction, ids))
                )
            )
        )

    for n in range(20):
        insert(f"t{n:02d}", "again")
        assert len(read_silver_files(lake)) <= MAX_PARTS
    assert values(lake.silver.read(), "transactionId") == [
        "again",
        *(f"t{n:02d}" for n in range(20)),
    ]
    lake.silver.compact()
    for path in read_silver_files(lake):
        (local_path(lake.silver.path) / path).write_text("damaged on purpose")
    insert("t03", "new")
    assert [part.rows for part in lake.silver.parts()] == [21, 1]


def test_registered_bronze_partitions_stay_queryable_after_append_compaction_and_restart(
    spark, sql_lake
):
    lines_df = make_dated_lines(
        *(
            make_file_lines(object_key(day), transaction(), "[]")
            for day in ("2024-03-15", "2024-03-16")
        )
    )
    sql_lake.bronze.append(lines_df)
    sql_lake.sync_catalog(["2024-03-15"])
    assert values(
        sql_lake.catalog.table(BRONZE_TABLE), "transactionId", "amountCents", "day"
    ) == [("t1", -1200, "15")]
    sql_lake.bronze.append(lines_df)
    sql_lake.sync_catalog(["2024-03-15"])
    assert values(sql_lake.catalog.table(BRONZE_TABLE), "day") == ["15", "15"]
    sql_lake.bronze.compact()
    restarted_lake = Lake(spark, sql_lake.root, sql_lake.catalog.database)
    restarted_lake.sync_catalog()
    assert values(restarted_lake.catalog.table(BRONZE_TABLE), "day") == ["15", "15"]


def test_registering_partition_without_files_leaves_bronze_empty_and_readable(sql_lake):
    sql_lake.sync_catalog(["2024-03-15"])
    assert (
        values(sql_lake.bronze.read())
        == values(sql_lake.catalog.table(BRONZE_TABLE))
        == []
    )


def test_top_rows_break_ties_by_key_and_sort_nulls_last(spark):
    later_day = date(2024, 3, 16)
    earlier_day = date(2024, 3, 15)
    rows = [
        ("a", later_day, None, 1),
        ("z", later_day, -5, 1),
        (None, earlier_day, 9, 1),
        ("c", earlier_day, 9, 1),
        ("b", earlier_day, 9, 1),
    ]
    report_df = get_top_rows(
        spark.createDataFrame(rows, gold_schema(SPEND)), SPEND, count=3
    )
    assert values(report_df, "position", "accountId") == [(1, "z"), (2, "a"), (3, "b")]


def test_saved_queries_load_from_files_and_missing_sql_aborts_registration(
    spark, sql_lake, tmp_path
):
    (tmp_path / "days.sql").write_text(
        "SELECT count(*) AS days FROM {database}.gold_daily_volume_by_type;\n"
    )
    with pytest.raises(ValueError, match="'missing' has no text"):
        register_reports(
            sql_lake, load_saved_queries(str(tmp_path), ["days", "missing"])
        )
    assert not spark.catalog.databaseExists(sql_lake.catalog.database)
    assert values(
        run_reports(sql_lake, load_saved_queries(str(tmp_path)))["days"], "days"
    ) == [0]
