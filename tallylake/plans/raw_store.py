"""The raw store: the full plaintext record of every transaction, with last-write-wins semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallylake.operators.dedup import TRANSACTION_KEY, last_per_key
from tallylake.operators.messages import validate_raw_messages, repair_envelopes
from tallylake.plans.dead_letters import RAW_QUEUE, store_dead_letters
from tallylake.session import cached, run_concurrently
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize
from tallylake.sources.table import batch_name


def load_raw_store(
    messages_df: DataFrame, lake: Lake, batch: str | None = None
) -> None:
    """Upsert queued messages by transaction id, and dead-letter those that fail validation.

    The record with the highest ``queueSeq`` is kept across batches, so batch boundaries and order do not matter.
    """
    batch = batch or batch_name(messages_df, "messages")
    is_valid = col("reason").isNull()
    validated_df = validate_raw_messages(messages_df).withColumn(
        "body", when(~is_valid, col("body"))
    )
    with cached(validated_df):
        run_concurrently(
            lake.spark,
            lambda: lake.raw.upsert(
                last_per_key(
                    validated_df.filter(is_valid), TRANSACTION_KEY, ["queueSeq"]
                ),
                batch,
            ),
            lambda: store_dead_letters(validated_df, RAW_QUEUE, lake),
        )


def redrive_dead_letters(lake: Lake) -> DataFrame:
    """Move dead letters whose only error is a bad envelope into the raw store, and return them with their ``fault``.

    Each keeps its ``queueSeq``, so it never overwrites a newer record; ``isCurrent`` flags those that are now latest.
    """
    dead_letters_df = lake.dead_letters.read().filter(
        (col("queue") == RAW_QUEUE) & (col("reason") == "bad_message")
    )
    validated_df = validate_raw_messages(
        repair_envelopes(dead_letters_df.select(col("seq").alias("queueSeq"), "body"))
    )
    repaired_df = materialize(
        validated_df.filter(col("reason").isNull()).select(
            "queueSeq", *TRANSACTION_KEY, "fault", "item"
        )
    )
    if not repaired_df.isEmpty():
        lake.raw.upsert(last_per_key(repaired_df, TRANSACTION_KEY, ["queueSeq"]))
        redriven_df = repaired_df.select(
            lit(RAW_QUEUE).alias("queue"), col("queueSeq").alias("seq")
        )
        lake.dead_letters.rewrite(
            lambda df: df.join(redriven_df, ["queue", "seq"], "left_anti")
        )
    current_df = lake.raw.read_matching(repaired_df, TRANSACTION_KEY).select(
        "queueSeq", lit(True).alias("isCurrent")
    )
    return (
        repaired_df.drop("item")
        .join(current_df, "queueSeq", "left")
        .fillna({"isCurrent": False})
    )
