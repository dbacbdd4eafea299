"""Schema evolution: promote fields already stored in bronze to silver columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from tallylake.operators.bronze import LINE_ORDER, ExtraField, get_valid_lines
from tallylake.operators.dedup import first_per_key
from tallylake.operators.sizing import fits_broadcast
from tallylake.operators.skew import lookup
from tallylake.schemas import IDENTIFIER_FIELDS, SILVER_SCHEMA
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize


def add_silver_columns(
    lake: Lake, lines_df: DataFrame, fields: Sequence[ExtraField]
) -> None:
    """Add columns to silver and backfill them from each row's source bronze line. Later merges also populate them.

    Silver does not track row lineage, so the source is taken to be the first line that matches the row on all declared
    columns except the pseudonyms, which change on key rotation. Values are therefore never taken from a later
    duplicate of the transaction. Existing columns are skipped.
    """
    existing = {field.name.lower(): field for field in lake.silver.extra_fields()}
    conflicts = [
        field.name
        for field in fields
        if existing.get(field.name.lower(), field) != field
    ]
    if conflicts:
        raise ValueError(f"silver already defines {', '.join(conflicts)} differently")
    fields = [field for field in fields if field.name.lower() not in existing]
    if not fields:
        return
    new_columns = [field.name for field in fields]
    join_keys = ["transactionId", "_content"]
    row_hash = xxhash64(
        to_json(
            struct(
                *(name for name in SILVER_SCHEMA.names if name not in IDENTIFIER_FIELDS)
            )
        )
    )
    source_df = first_per_key(
        get_valid_lines(lines_df, fields).withColumn("_content", row_hash),
        join_keys,
        LINE_ORDER,
    )
    backfill_df = materialize(
        source_df.select(*join_keys, *new_columns).dropna(how="all", subset=new_columns)
    )

    def backfill_columns(df: DataFrame) -> DataFrame:
        return lookup(df.withColumn("_content", row_hash), backfill_df, join_keys).drop(
            "_content"
        )

    lake.silver.add_columns(
        fields, backfill_columns, regroup=not fits_broadcast(backfill_df)
    )
    lake.sync_catalog()
