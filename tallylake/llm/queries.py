"""Queries that run each operator with production settings on a full table in a data folder and return compact results."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
)

from tallylake.llm import (
    language_id,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    warc,
)
from tallylake.llm.documents import document_key, text, join_lookup_column
from tallylake.llm.substring_dedup import remove_repeated_windows
from tallylake.sources.inputs import repartition_if_needed
from tallylake.sources.scratch import materialize, new_scratch_folder

LINE_DEDUP_PARAMS = {"min_length": 20, "min_documents": 3}
NEAR_DEDUP_PARAMS = {"shingle": 4, "radius": 4}
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return repartition_if_needed(df, stored=df)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on the labels of all but a ``held_out`` quarter."""
    docs = read_table(spark, data_dir)
    classifier = language_id.fit_language_classifier(docs.filter(~_is_held_out(4)))
    predictions = language_id.identify_languages(docs, classifier)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on all but a ``held_out`` seventh of them."""
    model, scores = language_model.train_and_score(
        read_table(spark, data_dir), is_training=~_is_held_out(7)
    )
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full table for the five nearest neighbours of each embedding whose id is divisible by 50."""
    index = neighbours.build_index(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest_neighbours(
        index, is_query=col("vec_id") % 50 == 0, count=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir), **NEAR_DEDUP_PARAMS
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document; return word counts and a hash of each remaining text."""
    deduped_df = remove_repeated_windows(read_table(spark, data_dir), width=13)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return total and dropped line counts and a hash of each remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", text())
    bitmaps = materialize(line_dedup.build_keep_bitmaps(docs, **LINE_DEDUP_PARAMS))
    joined_df, bitmap_col = join_lookup_column(docs, bitmaps, document_key(), "flips")
    return joined_df.select(
        "doc_id",
        size(split("text", "\n")).cast("long").alias("n_lines"),
        line_dedup.count_dropped_lines(col(bitmap_col)).alias("n_dropped"),
        sha2(
            line_dedup.filter_lines_by_bitmap(col("text"), col(bitmap_col)), 256
        ).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_training_documents(read_table(spark, data_dir)).drop("token_ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in shared scratch space, then read back each record's metadata."""
    folder = new_scratch_folder(spark, "archive")
    warc.write_archive(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1000
    )
    records = warc.read_archive(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, including repeats, along with its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_training_mix(read_table(spark, data_dir))
    exploded_df = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails the base rules, and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = quality.evaluate_quality(read_table(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size, using each document at most twice."""
    return mixing.plan_mix(docs, _assign_source_weights, total_share=1.5, max_repeats=2)


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the pieces.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    pieces = packing.pack_documents(
        docs,
        os.path.join(folder, TOKENIZER_FILENAME),
        end_id=2,
        capacity=4096,
        by_word=True,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _assign_source_weights(
    sources: Sequence[mixing.Source],
) -> dict[mixing.Source, float]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
