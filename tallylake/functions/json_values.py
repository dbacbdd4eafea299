"""Helpers for reading JSON values stored as variants, without Spark's implicit coercion between JSON types."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    create_map,
    exists,
    from_json,
    is_variant_null,
    lit,
    lower,
    map_concat,
    map_filter,
    map_keys,
    schema_of_variant,
    sort_array,
    substring_index,
    transform_values,
    when,
)


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array or object), or SQL null for a missing value."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(variant_type.isin("string", "boolean", "array", "object"), variant_type)
        .when(variant_type == "void", "null")
        .when(value.isNotNull(), "number")
    )


def is_present(value: Column) -> Column:
    """Check that the value is neither missing nor JSON null. The result is never null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Cast any non-null value to text. Strings are unquoted; other types are serialized as JSON."""
    return value.try_cast("string")


def as_string(value: Column) -> Column:
    return _cast_if_type_matches(value, "STRING")


def as_integer(value: Column) -> Column:
    """Read a JSON integer that fits in 64 bits. Values such as ``"12"``, ``1.5`` and ``12.0`` return null."""
    return _cast_if_type_matches(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    return _cast_if_type_matches(value, "BOOLEAN")


def as_number(value: Column) -> Column:
    return when(json_type(value) == "number", value.try_cast("double"))


# Maps each SQL type to a reader that returns null when the JSON type does not match.
STRICT_READERS = {
    "string": as_string,
    "bigint": as_integer,
    "boolean": as_boolean,
    "double": as_number,
}


def field_names(record: Column) -> Column:
    """Return the keys of a map-typed record as a comma-separated string, sorted by code point."""
    return array_join(sort_array(map_keys(record)), ",")


def set_field(record: Column, name: str, value: Column) -> Column:
    """Add or overwrite a field in a map-typed record."""
    other_fields = map_filter(record, lambda field, _: field != name)
    return map_concat(other_fields, create_map(lit(name), value.cast("variant")))


def preserve_zero_fractions(record: Column, names: list[str]) -> Column:
    """Preserve values like ``12.0`` in the named fields of a map-typed record. Spark would write them as integers."""

    def has_zero_fraction(value: Column) -> Column:
        return (
            schema_of_variant(value).startswith("DECIMAL")
            & as_text(value).try_cast("bigint").isNotNull()
        )

    def preserve_fraction(name: Column, value: Column) -> Column:
        as_double = value.cast("double").cast("variant")
        return when(name.isin(names) & has_zero_fraction(value), as_double).otherwise(
            value
        )

    needs_cast = exists(array(*(record[name] for name in names)), has_zero_fraction)
    return when(needs_cast, transform_values(record, preserve_fraction)).otherwise(
        record
    )


def collection_literal(value, data_type: str) -> Column:
    """Build a literal from a large list or mapping, passing it to Spark in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _cast_if_type_matches(value: Column, data_type: str) -> Column:
    return when(schema_of_variant(value) == data_type, value.try_cast(data_type))
