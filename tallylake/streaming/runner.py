"""Helpers for running streaming queries with exactly-once micro-batch writes."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.parsing import allow_duplicate_json_keys
from tallylake.session import with_defaults
from tallylake.sources.filesystem import FileSystem
from tallylake.sources.scratch import short_lived_scratch
from tallylake.sources.table import Table, UpsertTable

TRIGGER_INTERVAL = "60 seconds"

# Events arrive up to a year late, so no stream has a watermark and state never expires. State must therefore be
# stored on disk rather than on the heap, and checkpointed incrementally.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, str], None]


def start_stream(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: BatchWriter,
    drain: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_name)`` for each micro-batch. A batch replayed on restart keeps its name.

    With ``drain``, the query processes all available data and terminates. Otherwise it triggers every minute.
    """
    spark = stream_df.sparkSession
    files = FileSystem(spark, checkpoint)
    allow_duplicate_json_keys(spark)

    def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so the name includes the query ID from the checkpoint metadata.
        query_id = json.loads(files.read_text(f"{checkpoint}/metadata"))["id"]
        with short_lived_scratch(spark):
            write_batch(batch_df, f"stream-{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_named_batch)
    )
    writer = (
        writer.trigger(availableNow=True)
        if drain
        else writer.trigger(processingTime=TRIGGER_INTERVAL)
    )
    with with_defaults(spark, _state_store_defaults(spark)):
        return writer.start()


def start_stateful_stream(
    updates: DataFrame,
    checkpoint: str,
    table: Table | UpsertTable,
    write_batch: BatchWriter,
    drain: bool,
) -> StreamingQuery:
    """Run a streaming aggregation through ``start_stream`` in update mode; ``write_batch`` writes to ``table``."""

    def write_batch_once(batch_df: DataFrame, batch_name: str) -> None:
        if table.has_batch(batch_name):
            # The output was committed before a restart but the state was not; Spark only updates it as the batch is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_name)

    return start_stream(
        updates, checkpoint, write_batch_once, drain, output_mode="update"
    )


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, even if one fails early, and then raise if any failed."""
    if queries:
        try:
            queries[0].awaitTermination()
        finally:
            wait_for(*queries[1:])


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, which a query copies at startup and keeps for its lifetime."""
    min_partitions = 1 if spark.sparkContext.master.startswith("local") else 200
    return _STATE_STORE_CONFIG | {
        "spark.sql.shuffle.partitions": str(
            max(spark.sparkContext.defaultParallelism, min_partitions)
        )
    }
