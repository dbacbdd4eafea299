"""Pipeline from raw documents to packed training sequences: filter, deduplicate lines and documents, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including extra ones. Each accepts an empty DataFrame and texts of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallylake.llm import line_dedup, mixing, quality, queries, simhash
from tallylake.sources.scratch import Snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null and empty texts) or are outliers in their group.

    A null language or source is treated as a regular value. Duplicate rows and rows with a null id are each evaluated
    on their text.
    """
    return quality.drop_low_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in its last document, and recompute ``n_chars``.

    No row is dropped, even if all its lines are removed. Null texts stay null; rows with the same id count as one
    document.
    """
    deduped_df = line_dedup.deduplicate_lines(docs, **queries.LINE_DEDUP_PARAMS)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, ordering null ids last.

    Identical rows also count as duplicates. All texts with no words, including nulls, form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, **queries.NEAR_DEDUP_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero, one or two times with its original id.

    The null source is ordered last. Duplicate rows are sampled identically, and texts with no words are included only
    when their entire source is.
    """
    return mixing.apply_mix(docs, queries.plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, treating duplicates separately. A null or empty text yields only the end token."""
    return queries.pack_training_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table. Each result is written as Parquet to shared storage and reread."""
    docs = queries.read_table(spark, sf_dir)
    snapshot = None
    for _, stage in STAGES:
        previous_snapshot = snapshot
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        docs = snapshot.rows
        if previous_snapshot:
            previous_snapshot.release()
    return docs
