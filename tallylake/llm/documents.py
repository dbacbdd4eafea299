"""Shared document and word definitions, and helpers for joining results back to their source rows.

A corpus has an integer ``doc_id`` and a ``text`` column. Both may contain nulls and duplicates, so results are joined
on a composite ``key`` of the id and a content hash.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_SCHEMA = "key struct<doc_id: long, version: long>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def words(column: Column) -> Column:
    """Split a string column into words on ASCII whitespace."""
    return regexp_extract_all(column, lit(WORD_PATTERN), 0)


def ascii_lower(column: Column) -> Column:
    """Lowercase A-Z only, so that the result is the same in every locale and Unicode version."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key from the id and a hash of the text and ``extra_cols``."""
    content = [
        text(),
        *(
            part
            for name in extra_cols
            for part in (col(name).cast("string"), col(name).isNull())
        ),
    ]
    return struct(doc_id(), xxhash64(*content).alias("version")).alias("key")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_lookup_column(
    docs: DataFrame, lookup_df: DataFrame, key: Column, value_col: str
) -> tuple[DataFrame, str]:
    """Left-join ``value_col`` from a lookup with one row per ``key``. Return the result and the new column's name."""
    key_col = unique_column_name(docs, "key")
    output_col = unique_column_name(docs, value_col)
    lookup_df = lookup_df.select(
        col("key").alias(key_col), col(value_col).alias(output_col)
    )
    return docs.join(lookup_df, key == col(key_col), "left").drop(key_col), output_col


def estimate_group_count(docs: DataFrame, group_bytes: int) -> int:
    """Estimate how many groups of about ``group_bytes`` are needed to hold the texts. Triggers one scan."""
    total_bytes = (
        docs.agg(F.sum(octet_length(text()) + lit(16).cast("long"))).first()[0] or 0
    )
    return total_bytes // group_bytes + 1


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
