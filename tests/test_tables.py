"""Tests that tables stay consistent and apply each batch exactly once, regardless of where a job fails."""

from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallylake import Lake
from tallylake.operators.sizing import SMALL_INPUT_BYTES
from tallylake.schemas import BIGINT, STRING, schema
from tallylake.session import run_concurrently
from tallylake.sources.filesystem import FileSystem
from tallylake.sources.scratch import Snapshot, get_checkpoint_folder
from tallylake.sources.table import Table, batch_name
from tallylake.sources.versions import ConcurrentWriteError, VersionLog
from tests.support import (
    read_data_files,
    local_path,
    collect_as_map,
    settings,
    stopping_at,
    values,
)

COLUMNS = schema(id=BIGINT, note=STRING)


@pytest.fixture
def rows(spark):
    return lambda start, end, note="": spark.range(
        start, end, numPartitions=2
    ).withColumn("note", lit(note))


@pytest.fixture
def table(lake, rows):
    notes_table = lake.table("notes", COLUMNS)
    notes_table.append(rows(0, 2))
    return notes_table


def test_table_reads_as_empty_before_first_write(lake):
    assert lake.table("notes", COLUMNS).read().dtypes == [
        ("id", "bigint"),
        ("note", "string"),
    ]
    assert lake.refusals().isEmpty()
    assert not local_path(lake.root).exists()


def test_named_batch_append_is_idempotent(table, rows):
    for batch in ("a", "b", "a"):
        table.append(rows(2, 4, batch), batch)
    assert values(table.read(), "note") == ["", "", "a", "a", "b", "b"]
    assert values(table.read("a")) == [(2, "a"), (3, "a")]


@pytest.mark.parametrize(
    "step", [(Table, "_save"), (VersionLog, "publish"), (FileSystem, "move")]
)
def test_retry_completes_batch_interrupted_at_any_step(lake, table, rows, step):
    with stopping_at(*step):
        table.append(rows(2, 6), "batch")
    lake.table("notes", COLUMNS).append(rows(2, 6), "batch")
    assert values(table.read(), "id") == list(range(6))


def test_next_writer_recovers_partially_moved_batch(lake, table, rows):
    with stopping_at(FileSystem, "move"):
        table.append(rows(2, 6), "batch")
    first_file = min(local_path(table.path).rglob("batch.part-*"))
    first_file.rename(local_path(table.location()) / first_file.name)
    lake.table("notes", COLUMNS).append(rows(6, 7), "later")
    assert values(table.read(), "id") == list(range(7))
    assert table.has_batch("batch")


def test_empty_batch_adds_no_data_files(table, rows):
    before = read_data_files(table.path)
    table.append(rows(0, 0), "empty")
    assert read_data_files(table.path) == before
    assert table.has_batch("empty")


def test_batch_name_depends_on_content_but_not_row_order(rows):
    name = batch_name(rows(0, 9), "notes")
    assert name == batch_name(rows(0, 9).repartition(5), "notes")
    assert name != batch_name(rows(0, 9, "changed"), "notes")


@pytest.mark.parametrize("small_input_bytes", [0, 1 << 30])
def test_insert_new_skips_existing_keys(spark, table, rows, small_input_bytes):
    with settings(spark, {SMALL_INPUT_BYTES: small_input_bytes}):
        table.insert_new(rows(1, 3, "new"), ["id"])
    assert collect_as_map(table.read(), "id", "note") == {0: "", 1: "", 2: "new"}


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="broken row"):
        table.rewrite(
            lambda df: df.withColumn(
                "note", raise_error(lit("broken row")).cast("string")
            )
        )
    assert values(table.read(), "id") == [0, 1]


def test_reader_keeps_its_snapshot_after_rewrite(lake, table):
    snapshot_df = table.read()
    old_location = table.location()
    table.rewrite(lambda df: df.filter(col("id") > 0))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [1])
    assert lake.superseded() == [old_location]


def test_rewrite_fails_on_concurrent_append_without_losing_rows(table, rows):
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df.limit(0), check=lambda _: table.append(rows(2, 3)))
    assert values(table.read(), "id") == [0, 1, 2]


def test_concurrent_appends_are_applied_exactly_once(spark, table, rows):
    run_concurrently(
        spark,
        *(
            partial(table.append, rows(n, n + 1), f"batch{n}")
            for n in [*range(2, 8), 2]
        ),
    )
    assert values(table.read(), "id") == list(range(8))


def test_upsert_replaces_or_deletes_whole_rows(lake, rows):
    upsert_table = lake.upsert_table("notes", COLUMNS, ["id"])
    upsert_table.upsert(rows(0, 3, "old"))
    upsert_table.upsert(rows(1, 4, "new").withColumn("deleted", col("id") == 2))
    assert collect_as_map(upsert_table.read(), "id", "note") == {
        0: "old",
        1: "new",
        3: "new",
    }
    assert collect_as_map(
        upsert_table.read_matching(rows(1, 3), ["id"]), "id", "note"
    ) == {1: "new"}


def test_upsert_log_is_compacted_as_it_grows(lake, rows):
    upsert_table = lake.upsert_table("notes", COLUMNS, ["id"])
    upsert_table.WRITES_PER_SIZE_CHECK = 3
    for note in "abcd":
        upsert_table.upsert(rows(0, 2, note), note)
    assert values(upsert_table.log.read(), "note") == ["c", "c", "d", "d"]
    upsert_table.upsert(rows(0, 2, "a"), "a")
    assert values(upsert_table.read(), "note") == ["d", "d"]


def test_directories_not_created_by_this_process_are_not_removed(spark, tmp_path):
    assert not FileSystem(spark, str(tmp_path)).remove_if_own(str(tmp_path))
    assert tmp_path.exists()


def test_snapshot_is_stored_in_checkpoint_dir_until_released(spark, rows):
    snapshot = Snapshot(rows(0, 2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = [local_path(path) for path in snapshot.rows.inputFiles()]
    assert values(snapshot.rows, "id") == [0, 1]
    assert all(
        file.is_relative_to(local_path(checkpoint_dir).absolute()) for file in files
    )
    snapshot.release()
    assert not any(file.exists() for file in files)


def test_cluster_never_falls_back_to_local_temp_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize(
    "wrong",
    [{"root": ""}, {"raw_table": ""}, {"raw_table": "../up"}, {"database": "a; b"}],
)
def test_lake_requires_root_and_valid_identifiers(spark, tmp_path, wrong):
    with pytest.raises(ValueError, match="required"):
        Lake(spark, **{"root": tmp_path} | wrong)
