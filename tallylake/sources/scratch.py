"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there survives the loss of any executor, and is removed when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.filesystem import FileSystem

_run_folders: dict[str, str] = {}
_temporary_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's subfolder of the checkpoint folder."""
    checkpoint_folder = get_checkpoint_folder(spark)
    fs = FileSystem(spark, checkpoint_folder)
    if checkpoint_folder not in _run_folders:
        run_folder = fs.new_folder(fs.qualified(checkpoint_folder), "tallylake")
        fs.remove_if_own(run_folder, at_exit=True)
        _run_folders[checkpoint_folder] = run_folder
    folder = fs.new_folder(_run_folders[checkpoint_folder], label)
    if (created_folders := _temporary_paths.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch folders created in this context, so that streaming jobs do not accumulate them."""
    created_folders: list[str] = []
    token = _temporary_paths.set(created_folders)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove_if_own(folder)


class Snapshot:
    """A DataFrame written to scratch storage and read back as ``rows``, which truncates its lineage."""

    def __init__(self, rows: DataFrame):
        self._folder = new_scratch_folder(rows.sparkSession, "snapshot")
        rows.write.parquet(self._folder)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self._folder)

    def release(self) -> None:
        """Delete the snapshot's files early, for example once a loop has materialized its next iteration."""
        FileSystem(self.rows.sparkSession, self._folder).remove_if_own(self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once for reuse. Unlike a cache, the copy has accurate statistics and supports column pruning."""
    return Snapshot(rows).rows
