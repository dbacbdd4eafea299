"""The entry point of the lake: validate webhook payloads and publish the valid ones as messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.operators.messages import validate_payloads, wrap_messages
from tallylake.session import cached, run_concurrently
from tallylake.sources.lake import Lake
from tallylake.sources.table import batch_name


def publish_payloads(
    payloads_df: DataFrame, lake: Lake, topic: str, batch: str | None = None
) -> str:
    """Append an envelope per valid payload to the message table, and store rejected payloads with their reason.

    Returns the batch name, which is derived from the input by default. A batch is never published twice.
    """
    if not topic or not topic.strip():
        raise ValueError("a topic name is required")
    batch = batch or batch_name(payloads_df, "payloads")
    is_valid = col("reason").isNull()
    with cached(validate_payloads(payloads_df).drop("transactionId")) as validated_df:
        run_concurrently(
            lake.spark,
            lambda: lake.messages.append(
                wrap_messages(validated_df.filter(is_valid), topic), batch
            ),
            lambda: lake.rejected_payloads.append(
                validated_df.filter(~is_valid), batch
            ),
        )
    return batch
