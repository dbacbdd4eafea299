"""Privacy queries: PII leak detection, re-identification risk, key rotation and customer erasure."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import privacy
from tallylake.operators.gold import SPEND
from tallylake.operators.parsing import parse_json
from tallylake.plans.erasure import erase_customers
from tallylake.plans.event_import import import_events, import_silver
from tallylake.plans.key_rotation import rotate_key
from tallylake.plans.leak_repair import repair_leaks
from tallylake.plans.refresh import merge_lines
from tallylake.plans.rule_sets import load_rule_sets
from tallylake.queries.shared import (
    INPUT_BATCH_NAME,
    get_next_hash_key,
    read_partitioned_lines,
    read_events,
    read_transactions,
    scratch_lake,
    get_hash_key,
)
from tallylake.rules import DEFAULT_RULES, FieldRules
from tallylake.schemas import (
    DAY_PARTITION_COLUMNS,
    FREE_TEXT_FIELDS,
    IDENTIFIER_FIELDS,
    STRING,
    schema,
)
from tallylake.sources.inputs import read_for_parsing, read_input


def field_coverage_audit(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """List payload fields and their JSON types, flagging those not covered by a rule or schema."""
    return privacy.field_coverage(
        read_for_parsing(spark, data_dir, "webhook_payloads"), rules
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads each configured rule matches, and those it misses only because of field name casing."""
    rule_sets = load_rule_sets(read_input(spark, data_dir, "field_rules"))
    return privacy.rule_usage(
        read_for_parsing(spark, data_dir, "webhook_payloads"), rule_sets
    )


def bronze_leak_scan(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Find bronze lines and fields that contain plaintext PII."""
    return privacy.find_pii_leaks(
        read_for_parsing(spark, data_dir, "bronze_lines"), rules
    )


def bronze_leak_repair(
    spark: SparkSession, data_dir: str, rules: FieldRules = DEFAULT_RULES
) -> DataFrame:
    """Load bronze and silver, drop or hash leaked PII in both, and return each bronze line's PII fields."""
    lake = scratch_lake(spark)
    lines = read_partitioned_lines(spark, data_dir)
    lake.bronze.append(lines)
    merge_lines(lines, lake)
    repair_leaks(lake, rules, get_hash_key(spark))
    record_schema = schema(
        **dict.fromkeys(
            ["transactionId", *IDENTIFIER_FIELDS, *FREE_TEXT_FIELDS], STRING
        )
    )
    return parse_json(lake.bronze.read(), "line", record_schema, "record").select(
        *DAY_PARTITION_COLUMNS, "record.*"
    )


def pseudonym_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties with multiple pseudonyms caused by inconsistent IBAN formatting."""
    return privacy.find_inconsistent_pseudonyms(
        read_transactions(spark, data_dir), get_hash_key(spark)
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often silver's plaintext quasi-identifiers narrow a transaction down to one or a few accounts."""
    return privacy.reidentification_risk(read_transactions(spark, data_dir))


def pseudonym_key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver with the current hash key, rotate to the next key, and return the old-to-new pseudonym mapping."""
    lake = scratch_lake(spark)
    events = read_events(spark, data_dir)
    hash_key = get_hash_key(spark)
    import_silver(events, lake, DEFAULT_RULES, hash_key)
    return rotate_key(lake, events, hash_key, get_next_hash_key(spark))


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into every layer, apply customer erasure requests, and return the updated daily spend."""
    lake = scratch_lake(spark)
    hash_key = get_hash_key(spark)
    import_events(
        read_events(spark, data_dir), lake, DEFAULT_RULES, hash_key, INPUT_BATCH_NAME
    )
    erase_customers(read_input(spark, data_dir, "erasure_requests"), lake, hash_key)
    return lake.gold.read(SPEND)
