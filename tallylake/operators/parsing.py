"""Strict JSON parsing of a string column.

By default, ``from_json`` accepts single quotes and trailing text, returns partial results for malformed objects and
unpacks arrays. These parsers return null for anything but exactly one well-formed JSON value of the expected type.
They also return null beyond Spark's own limits: a string of over 20 million characters, or over 1000 nesting levels
or digits.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    size,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tallylake.functions.json_values import STRICT_READERS
from tallylake.functions.text import ColumnOrName
from tallylake.schemas import BOOLEAN, STRING, schema

VARIANT = VariantType()
VARIANT_MAP = MapType(STRING, VARIANT)

# The input is wrapped in a two-element array, followed by a sentinel that is only found if the input is one complete
# value. The wrapper and sentinel use an unguessable field name, so crafted input cannot close and reopen the wrapper.
_WRAPPER_FIELD = f"m{secrets.token_hex(12)}"
_FRAME_START = f'{{"{_WRAPPER_FIELD}":['
_FRAME_END = f',{{"{_WRAPPER_FIELD}":true}}]}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never inlines a generator's input.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in nested objects, as JSON does. Spark only offers this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(
    df: DataFrame, text: ColumnOrName, data_type: DataType, output_col: str
) -> DataFrame:
    """Parse ``text`` as ``data_type`` into ``output_col``, which is null on failure. Field names are case-sensitive.

    ``data_type`` is a struct to read selected fields, ``VARIANT_MAP`` to keep all fields, or ``VARIANT`` for any value.
    For duplicate keys at any depth, the last value is kept; see ``allow_duplicate_json_keys``.
    """
    allow_duplicate_json_keys(df.sparkSession)
    wrapped_text = concat(lit(_FRAME_START), text, lit(_FRAME_END))
    df = evaluate_once(
        df,
        "_frame",
        from_json(wrapped_text, _build_wrapper_schema(data_type), _STRICT_JSON_OPTIONS),
    )
    elements = col("_frame")[_WRAPPER_FIELD]
    value = get(elements, 0)
    sentinel = get(elements, 1)
    if data_type == VARIANT:
        sentinel_flag = try_variant_get(sentinel, f"$.{_WRAPPER_FIELD}", "boolean")
    elif data_type == VARIANT_MAP:
        value = _deduplicate_map_keys(value)
        sentinel_flag = sentinel[_WRAPPER_FIELD]
    else:
        value = value.dropFields(_WRAPPER_FIELD)
        sentinel_flag = sentinel[_WRAPPER_FIELD]
    is_well_formed = (
        col("_frame.damaged").isNull()
        & (size(elements) == 2)
        & sentinel_flag.isNotNull()
    )
    return evaluate_once(df, output_col, when(is_well_formed, value)).drop("_frame")


def build_parse_schema(target_schema: StructType) -> StructType:
    """Build a parse schema whose fields accept any JSON value, so a type mismatch in one cannot affect the others."""
    return schema(
        **{
            field.name: STRING if field.dataType == STRING else VARIANT
            for field in target_schema
        }
    )


def typed_fields(parsed: Column, target_schema: StructType) -> dict[str, Column]:
    """Extract typed columns from a value parsed with ``build_parse_schema``; mistyped numbers and booleans are null."""
    return {
        field.name: (
            parsed[field.name]
            if field.dataType == STRING
            else STRICT_READERS[field.dataType.simpleString()](parsed[field.name])
        )
        for field in target_schema
    }


def typed_fields_sql(
    table: str, text: str, target_schema: StructType, passthrough_cols: Sequence[str]
) -> str:
    """Build the view SQL equivalent of ``parse_json`` and ``typed_fields``, dropping rows that are not JSON objects.

    A view runs with the reader's session settings, so the query avoids variants. It parses every field as a string,
    and accepts a number or boolean only if a second, typed parse gives the same value.
    """
    options = ", ".join(
        f"'{part}'" for option in _STRICT_JSON_OPTIONS.items() for part in option
    )
    wrapper_schema = _build_wrapper_schema(
        schema(**dict.fromkeys(target_schema.names, STRING))
    ).simpleString()
    wrapper_sql = f"from_json(concat('{_FRAME_START}', {text}, '{_FRAME_END}'), '{wrapper_schema}', map({options}))"
    non_string_schema = StructType(
        [field for field in target_schema if field.dataType != STRING]
    )
    elements = f"frame.{_WRAPPER_FIELD}"
    typed_struct = (
        f"from_json({text}, '{non_string_schema.simpleString()}', map({options}))"
    )

    def build_field_sql(name: str, sql_type: str) -> str:
        raw_value = f"{elements}[0].{name}"
        typed_value = f"{typed_struct}.{name}"
        return (
            raw_value
            if sql_type == "string"
            else f"CASE WHEN try_cast({raw_value} AS {sql_type}) = {typed_value} THEN {typed_value} END"
        )

    fields = [
        f"{build_field_sql(field.name, field.dataType.simpleString())} AS {field.name}"
        for field in target_schema
    ]
    return (
        f"SELECT {', '.join([*fields, *passthrough_cols])} FROM {table} LATERAL VIEW OUTER explode(array({wrapper_sql})) AS frame "
        f"WHERE frame.damaged IS NULL AND size({elements}) = 2 AND get({elements}, 1).{_WRAPPER_FIELD} "
        f"AND get({elements}, 0) IS NOT NULL"
    )


def _build_wrapper_schema(data_type: DataType) -> StructType:
    element_type = (
        schema(data_type, **{_WRAPPER_FIELD: BOOLEAN})
        if isinstance(data_type, StructType)
        else data_type
    )
    return schema(**{_WRAPPER_FIELD: ArrayType(element_type)}, damaged=STRING)


def _deduplicate_map_keys(record: Column) -> Column:
    keys = map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    deduplicated = map_from_entries(F.filter(map_entries(record), is_last_occurrence))
    return when(size(array_distinct(keys)) == size(keys), record).otherwise(
        deduplicated
    )
