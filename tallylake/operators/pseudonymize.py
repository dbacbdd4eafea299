"""Apply field rules to typed tables and schemaless JSON records (variant maps). Both are simple projections."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnull,
    lit,
    map_concat,
    map_filter,
    sort_array,
    to_json,
    transform,
    transform_values,
    when,
)

from tallylake.functions.hashing import HashKey, is_digest, hmac_with_pads
from tallylake.functions.json_values import as_text, field_names, is_present
from tallylake.operators.parsing import VARIANT_MAP, VARIANT, parse_json
from tallylake.operators.sizing import fits_broadcast
from tallylake.rules import DROP, HASH, REQUIRE, FieldRules
from tallylake.sources.scratch import materialize


def require_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``failedField``: the first of ``fields`` that is null or not in the schema. ``""``, 0 and false are valid."""
    columns = set(df.columns)
    failed_field = _first_missing(
        fields, lambda name: col(name).isNotNull() if name in columns else lit(False)
    )
    return df.withColumn("failedField", failed_field)


def hash_fields(df: DataFrame, fields: Sequence[str], key: HashKey) -> DataFrame:
    """Replace each column whose name exactly matches one of ``fields`` with its keyed hash."""
    return df.withColumns(
        {name: key.digest(name) for name in df.columns if name in fields}
    )


def drop_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop any columns listed in ``fields``. Unlike ``DataFrame.drop``, this matches names exactly."""
    return df.drop(*(name for name in df.columns if name in fields))


def keep_fields(df: DataFrame, rules: FieldRules) -> DataFrame:
    """Select the columns that remain in plaintext: those that are kept, required or not covered by any rule."""
    return drop_fields(df, rules.hashed + rules.dropped)


def pseudonymize(df: DataFrame, rules: FieldRules, key: HashKey) -> DataFrame:
    """Apply a rule set to a typed table. Rows missing a required field are kept and flagged in ``failedField``."""
    return drop_fields(
        hash_fields(require_fields(df, rules.required), rules.hashed, key),
        rules.dropped,
    )


def first_missing_field(record: Column, rules: FieldRules) -> Column:
    """Return the first required field, in rule order, that is absent or null in a variant map."""
    return _first_missing(rules.required, lambda name: is_present(record[name]))


def pseudonymize_record(record: Column, rules: FieldRules, key: HashKey) -> Column:
    """Apply the rules to a variant map. Hashed fields are removed if null; unknown fields pass through unchanged."""
    return _apply_record_rules(record, rules, key.digest)


def violates_rules(record: Column, rules: FieldRules) -> Column:
    """Check whether a stored record contains a value that should be dropped, or plaintext that should be hashed."""
    drop_violations = [is_present(record[name]) for name in rules.dropped]
    hash_violations = [~is_digest(as_text(record[name])) for name in rules.hashed]
    return array_max(array(*drop_violations, *hash_violations, lit(False)))


def repair_record(record: Column, rules: FieldRules, key: HashKey) -> Column:
    """Apply the rules to a stored record like ``pseudonymize_record``, without rehashing existing digests."""
    return _apply_record_rules(record, rules, key.digest_unless_hashed)


def apply_rule_sets(
    payloads: DataFrame, rule_sets: DataFrame, key: HashKey
) -> DataFrame:
    """Return one row per rule set and JSON object payload, with the resulting record or the missing required field.

    ``rule_sets`` is a materialized DataFrame with ``ruleSet`` and ``rules`` columns. A single expression handles all
    rule sets and each payload is parsed once, so the plan does not grow with the number of rule sets.
    """
    payload = col("payload")
    result = col("result")

    def get_fields(action: str) -> Column:
        return F.filter("rules", lambda rule: rule["action"] == action)["fieldName"]

    def should_keep(name: Column, value: Column) -> Column:
        return ~array_contains("dropped", name) & (
            is_present(value) | ~array_contains("hashed", name)
        )

    def apply_hash_rule(name: Column, value: Column) -> Column:
        digest = hmac_with_pads(as_text(value), col("innerPad"), col("outerPad"))
        return when(array_contains("hashed", name), digest.cast(VARIANT)).otherwise(
            value
        )

    field_lists = {
        "required": get_fields(REQUIRE),
        "hashed": sort_array(get_fields(HASH)),
        "dropped": get_fields(DROP),
    }
    rules_df = rule_sets.withColumns(field_lists).drop("rules")
    parsed = (
        parse_json(payloads, "body", VARIANT_MAP, "payload")
        .select("requestId", payload)
        .dropna(subset="payload")
    )
    cross_joined = (
        parsed.join(broadcast(rules_df))
        if fits_broadcast(rules_df)
        else materialize(parsed).join(rules_df)
    )
    failed_field = get(F.filter("required", lambda name: ~is_present(payload[name])), 0)
    digests = transform(
        "hashed", lambda name: concat(name, lit("="), as_text(result[name]))
    )
    return (
        cross_joined.withColumns(
            {
                "failedField": failed_field,
                "innerPad": key.pads[0],
                "outerPad": key.pads[1],
            }
        )
        .withColumn(
            "result",
            when(
                isnull("failedField"),
                transform_values(map_filter(payload, should_keep), apply_hash_rule),
            ),
        )
        .select(
            "ruleSet",
            "requestId",
            "failedField",
            to_json(result).alias("record"),
            field_names(result).alias("fieldNames"),
            when(result.isNotNull(), array_join(digests, ",")).alias("digests"),
        )
    )


def _apply_record_rules(
    record: Column, rules: FieldRules, hash_fn: Callable[[Column], Column]
) -> Column:
    passthrough = map_filter(
        record, lambda name, _: ~name.isin(rules.hashed + rules.dropped)
    )
    empty_map = create_map().cast(VARIANT_MAP)

    def build_hashed_entry(name: str) -> Column:
        entry = create_map(lit(name), hash_fn(as_text(record[name])).cast(VARIANT))
        return when(is_present(record[name]), entry).otherwise(empty_map)

    return map_concat(passthrough, *map(build_hashed_entry, rules.hashed))


def _first_missing(fields: Sequence[str], has_value: Callable[[str], Column]) -> Column:
    return coalesce(
        *(when(~has_value(name), name) for name in fields), lit(None).cast("string")
    )
