"""Reapply the field rules to stored data, after a leak or after the rules were tightened."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, coalesce, col, lit, when

from tallylake.functions.hashing import HashKey
from tallylake.operators.delivery import to_json_line
from tallylake.operators.parsing import VARIANT_MAP, parse_json
from tallylake.operators.pseudonymize import violates_rules, repair_record
from tallylake.plans.delivery import validate_silver_settings
from tallylake.plans.refresh import refresh_gold
from tallylake.rules import FieldRules
from tallylake.session import run_concurrently
from tallylake.sources.lake import Lake
from tallylake.sources.silver import collect_event_days


def repair_leaks(lake: Lake, rules: FieldRules, key: HashKey) -> None:
    """Drop or hash the fields in bronze and silver that violate the rules, and refresh gold.

    Existing pseudonyms are not rehashed, and compliant lines are preserved byte for byte. A layer with no
    violations is not rewritten, so a rerun is a no-op.
    """
    validate_silver_settings(rules, key)
    run_concurrently(
        lake.spark,
        lambda: _repair_bronze(lake, rules, key),
        lambda: _repair_silver(lake, rules, key),
    )
    if lake.gold.is_built():
        refresh_gold(lake)
    lake.sync_catalog()


def _repair_bronze(lake: Lake, rules: FieldRules, key: HashKey) -> None:
    record = col("record")
    has_violation = violates_rules(record, rules)

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return parse_json(lines_df, "line", VARIANT_MAP, "record")

    def repair_lines(lines_df: DataFrame) -> DataFrame:
        repaired_df = parse_lines(lines_df).withColumn(
            "record", when(has_violation, repair_record(record, rules, key))
        )
        return repaired_df.withColumn("line", coalesce(to_json_line(record), "line"))

    if not parse_lines(lake.bronze.read()).filter(has_violation).isEmpty():
        lake.bronze.rewrite(repair_lines, regroup=False)


def _repair_silver(lake: Lake, rules: FieldRules, key: HashKey) -> None:
    silver_df = lake.silver.read()
    repaired_columns = {
        name: key.digest_unless_hashed(name)
        for name in silver_df.columns
        if name in rules.hashed
    }
    repaired_columns |= {
        field.name: lit(None).cast(field.dataType)
        for field in silver_df.schema
        if field.name in rules.dropped
    }
    change_flags = array(
        *(~col(name).eqNullSafe(value) for name, value in repaired_columns.items()),
        lit(False),
    )
    if changed_days := collect_event_days(silver_df.filter(array_max(change_flags))):
        lake.silver.rewrite(
            lambda df: df.withColumns(repaired_columns),
            regroup=False,
            changed_days=changed_days,
        )
