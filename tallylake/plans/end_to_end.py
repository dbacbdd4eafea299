"""The end-to-end pipeline as a single batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from tallylake.functions.hashing import HashKey
from tallylake.operators.bronze import list_partition_days
from tallylake.operators.messages import to_queue_messages
from tallylake.operators.skew import lookup
from tallylake.plans.delivery import validate_silver_settings, deliver_messages
from tallylake.plans.publish import publish_payloads
from tallylake.plans.raw_store import load_raw_store
from tallylake.plans.refresh import merge_lines, refresh_gold
from tallylake.rules import FieldRules
from tallylake.session import run_concurrently
from tallylake.sources.lake import Lake

DEFAULT_TOPIC = "transactions"


def ingest_payloads(
    payloads_df: DataFrame,
    lake: Lake,
    rules: FieldRules,
    key: HashKey,
    topic: str = DEFAULT_TOPIC,
    batch: str | None = None,
) -> None:
    """Ingest webhook payloads into the message table, the raw store, bronze, silver and gold.

    Each stage reads the previous stage's stored output for this batch and persists the records it rejects (see
    ``Lake.refusals``). The job is idempotent: a rerun completes an interrupted run without duplicating data.
    """
    validate_silver_settings(rules, key)
    batch = publish_payloads(payloads_df, lake, topic, batch)
    messages_df = to_queue_messages(lake.messages.read(batch))
    run_concurrently(
        lake.spark,
        lambda: load_raw_store(messages_df, lake, batch),
        lambda: deliver_messages(
            messages_df, lake, rules, key, batch, log_arrivals=True
        ),
    )
    arrivals_df = lake.arrivals.read(batch)
    bronze_df = lake.bronze.read_numbered(
        list_partition_days(arrivals_df), batch
    ).withColumn("lineDigest", md5("line"))
    first_arrivals_df = arrivals_df.groupBy("lineDigest").agg(
        F.min("queueSeq").alias("queueSeq")
    )
    sequenced_df = lookup(
        bronze_df, first_arrivals_df, ["lineDigest"], like=arrivals_df
    ).drop("lineDigest")
    lake.sync_catalog(merge_lines(sequenced_df, lake, order=["queueSeq"]))
    refresh_gold(lake)
