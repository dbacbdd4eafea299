"""Replay a stored backlog into a stream in sort-key order, regardless of file order."""

import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, format_string, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.sizing import get_max_batch_bytes, estimate_size_bytes
from tallylake.sources.filesystem import FileSystem, literal_pattern
from tallylake.sources.versions import VersionLog
from tallylake.streaming.runner import wait_for


def drain_in_order(
    source_df: DataFrame,
    order_cols: Sequence[str],
    staging_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Stream a table's unprocessed files through ``start_query`` in bounded batches ordered by ``order_cols``.

    ``source_df`` is a Parquet table or a projection of one. Its rows are range-partitioned into batches, which are
    moved to the stream's input directory one at a time. The query must process the available data and terminate.
    Calling this again after an interruption replays at most the in-flight batch. The sorted copy is stored in
    ``staging_dir``, which, like a checkpoint, must not be shared between streams.
    """
    spark = source_df.sparkSession
    input_dir = f"{staging_dir}/released"
    files = FileSystem(spark, staging_dir)
    files.create_folder(input_dir)
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    version_log = VersionLog(files, staging_dir)

    def process_staged_batches(pending_dir: str) -> None:
        for batch_dir in files.children(f"{staging_dir}/{pending_dir}"):
            files.move(
                f"{staging_dir}/{pending_dir}/{batch_dir}",
                f"{input_dir}/{pending_dir}-{batch_dir.partition('=')[2]}",
            )
            wait_for(start_query(stream_df))

    version = version_log.current()
    if version.number:
        wait_for(start_query(stream_df))
        process_staged_batches(version.notes["folder"])
    seen_files = version.notes.get("read", [])
    if new_files := sorted(set(source_df.inputFiles()) - set(seen_files)):
        pending_dir = version_log.new_folder()
        paths = [literal_pattern(unquote(path)) for path in new_files]
        _stage_backlog_batches(
            spark.read.schema(source_df.schema).parquet(*paths),
            order_cols,
            f"{staging_dir}/{pending_dir}",
        )
        version_log.publish(version, folder=pending_dir, read=seen_files + new_files)
        process_staged_batches(pending_dir)


def _stage_backlog_batches(
    backlog: DataFrame, order_cols: Sequence[str], output_dir: str
) -> None:
    """Range-partition the backlog into one directory per batch, with one file per core."""
    num_cores = backlog.sparkSession.sparkContext.defaultParallelism
    num_batches = math.ceil(
        estimate_size_bytes(backlog) / get_max_batch_bytes(backlog.sparkSession)
    )
    partitioned_df = backlog.repartitionByRange(num_batches * num_cores, *order_cols)
    batch_index = format_string("%09d", floor(spark_partition_id() / num_cores))
    partitioned_df.withColumn("step", batch_index).write.partitionBy("step").parquet(
        output_dir
    )
