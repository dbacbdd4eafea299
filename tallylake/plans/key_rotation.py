"""Rotate the lake's hashing key.

Hashes are irreversible, so old pseudonyms are mapped to new ones through their original plaintext values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode_outer,
    replace,
)

from tallylake.functions.hashing import HashKey
from tallylake.operators.parsing import parse_json
from tallylake.operators.sizing import fits_broadcast
from tallylake.operators.skew import lookup
from tallylake.plans.refresh import rebuild_gold
from tallylake.schemas import IDENTIFIER_FIELDS, STRING, schema
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize

_USAGE_COLUMNS = {
    "accountId": "accountUses",
    "customerId": "customerUses",
    "counterpartyIban": "counterpartyUses",
}
_IDENTIFIER_SCHEMA = schema(**dict.fromkeys(IDENTIFIER_FIELDS, STRING))


class IncompleteRotationError(RuntimeError):
    """Raised when some pseudonyms have no known plaintext value. All of silver remains on the old key."""


def read_plaintext_identifiers(lake: Lake) -> DataFrame:
    """Read the plaintext identifier columns from published messages, the raw store and imported identifiers."""
    items_df = (
        lake.raw.log.read().select("item").union(lake.messages.read().select("Message"))
    )
    identifiers_df = parse_json(items_df, "item", _IDENTIFIER_SCHEMA, "record").select(
        "record.*"
    )
    return identifiers_df.union(
        lake.imported_identifiers.read().select(*IDENTIFIER_FIELDS)
    )


def rotate_key(
    lake: Lake, plaintext_df: DataFrame, old_key: HashKey, new_key: HashKey
) -> DataFrame:
    """Rehash the identifiers with ``new_key`` in silver, and then in gold and bronze if they exist.

    ``plaintext_df`` holds the unhashed identifier columns. The new silver is read back and verified before publishing.
    Returns the old-to-new pseudonym mapping with usage counts in silver; it contains no keys or plaintext values.
    """
    digests = [
        old_key.digest("value").alias("oldPseudonym"),
        new_key.digest("value").alias("newPseudonym"),
    ]
    pseudonyms_df = (
        _unpivot_identifiers(plaintext_df).select("value").distinct().select(*digests)
    )
    mapping_df = _rotate_silver(lake, pseudonyms_df)
    if lake.gold.is_built():
        rebuild_gold(lake)
    if lake.bronze.location():
        _rotate_bronze(lake, materialize(pseudonyms_df))
    lake.sync_catalog()
    return mapping_df


def _rotate_silver(lake: Lake, pseudonyms_df: DataFrame) -> DataFrame:
    # A value already hashed with the new key maps to itself, so an interrupted rotation can be rerun.
    old_or_new = explode_outer(array_distinct(array("oldPseudonym", "newPseudonym")))
    mapping_df = materialize(
        pseudonyms_df.withColumn("stored", old_or_new).join(
            _uses(lake.silver.read()), "stored"
        )
    )
    lookups_by_field = {
        field: mapping_df.filter(col(usage_col) > 0).select(
            col("stored").alias(field), "newPseudonym"
        )
        for field, usage_col in _USAGE_COLUMNS.items()
    }

    def replace_pseudonyms(silver_df: DataFrame) -> DataFrame:
        df = silver_df
        for field, lookup_df in lookups_by_field.items():
            df = lookup(df, lookup_df, [field], like=silver_df)
            df = df.withColumn(field, coalesce("newPseudonym", field)).drop(
                "newPseudonym"
            )
        return df

    def verify_rotation(written_df: DataFrame) -> None:
        new_pseudonyms_df = mapping_df.select(col("newPseudonym").alias("value"))
        unmapped_count = (
            _unpivot_identifiers(written_df)
            .select("value")
            .distinct()
            .join(new_pseudonyms_df, "value", "left_anti")
            .count()
        )
        if unmapped_count:
            raise IncompleteRotationError(
                f"{unmapped_count} pseudonyms in silver could not be translated"
            )

    lake.silver.rewrite(
        replace_pseudonyms,
        check=verify_rotation,
        regroup=not all(map(fits_broadcast, lookups_by_field.values())),
    )
    return mapping_df.drop("stored")


def _rotate_bronze(lake: Lake, pseudonyms_df: DataFrame) -> None:
    """Replace the known pseudonyms in each parseable line, so that a later replay cannot reintroduce old ones."""

    def replace_pseudonyms(lines_df: DataFrame) -> DataFrame:
        df = parsed_df = parse_json(
            lines_df, "line", _IDENTIFIER_SCHEMA, "record"
        ).select(*lines_df.columns, "record.*")
        for field in IDENTIFIER_FIELDS:
            df = lookup(
                df,
                pseudonyms_df.withColumnRenamed("oldPseudonym", field),
                [field],
                like=parsed_df,
            )
            updated_line = coalesce(replace("line", field, "newPseudonym"), "line")
            df = df.withColumn("line", updated_line).drop(field, "newPseudonym")
        return df

    lake.bronze.rewrite(replace_pseudonyms, regroup=not fits_broadcast(pseudonyms_df))


def _uses(silver_df: DataFrame) -> DataFrame:
    counts = (
        count_if(col("field") == field).alias(usage_col)
        for field, usage_col in _USAGE_COLUMNS.items()
    )
    return (
        _unpivot_identifiers(silver_df)
        .groupBy(col("value").alias("stored"))
        .agg(*counts)
    )


def _unpivot_identifiers(df: DataFrame) -> DataFrame:
    return (
        df.select(*IDENTIFIER_FIELDS)
        .unpivot([], list(IDENTIFIER_FIELDS), "field", "value")
        .dropna()
    )
