"""Privacy audits. Results contain field names, locations and pseudonyms, but never plaintext values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from tallylake.functions.folders import in_events_folder
from tallylake.functions.hashing import HashKey, is_digest
from tallylake.functions.json_values import as_string, is_present, json_type
from tallylake.functions.text import is_non_empty, normalize_iban
from tallylake.operators.parsing import VARIANT_MAP, parse_json
from tallylake.operators.skew import sum_over_key, with_skew_safe_windows
from tallylake.rules import FieldRules
from tallylake.schemas import TRANSACTION_SCHEMA

# Attributes an attacker might know about a transaction, from fewest to most. Silver stores all of them in plaintext.
QUASI_IDENTIFIER_SETS = {
    "bank": ("day", "transactionType", "accountBic"),
    "route": ("day", "transactionType", "accountBic", "counterpartyBic"),
    "amount": (
        "day",
        "transactionType",
        "accountBic",
        "counterpartyBic",
        "amountCents",
    ),
}


def field_coverage(payloads: DataFrame, rules: FieldRules) -> DataFrame:
    """List every top-level field and JSON type in the payloads, and whether a rule or the schema covers the field.

    Unknown fields are written to bronze in plaintext.
    """
    name = col("fieldName")
    rule_actions = [
        when(name == field, action) for field, action in rules.actions.items()
    ]
    coverage = coalesce(
        *rule_actions,
        when(name.isin(TRANSACTION_SCHEMA.names), "declared").otherwise("unknown")
    )
    return (
        _explode_json_fields(payloads, "body", "receivedAt")
        .groupBy("fieldName", json_type(col("value")).alias("jsonType"))
        .agg(
            coverage.alias("coverage"),
            count("*").alias("payloads"),
            F.min("receivedAt").alias("firstSeenAt"),
            F.max("receivedAt").alias("lastSeenAt"),
        )
    )


def rule_usage(payloads: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count non-null values per rule: exact ``matches``, and ``nearMisses`` whose field names differ only in case.

    Rules are case-sensitive, so each near miss of a hash or drop rule is a value that passes through in plaintext.
    """
    by_field = (
        _explode_json_fields(payloads, "body")
        .filter(is_present(col("value")))
        .groupBy(col("fieldName").alias("name"))
    )

    def count_values_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_exact = col("name") == col("fieldName")
    return (
        rule_sets.select("ruleSet", inline("rules"))
        .join(by_field.count(), lower("name") == lower("fieldName"), "left")
        .groupBy("ruleSet", "fieldName", "action")
        .agg(
            count_values_where(is_exact).alias("matches"),
            count_values_where(~is_exact).alias("nearMisses"),
        )
    )


def find_pii_leaks(lines: DataFrame, rules: FieldRules) -> DataFrame:
    """Find bronze fields that the rules should have dropped or hashed, and other fields containing an email address."""
    name, value = col("fieldName"), col("value")
    text = coalesce(as_string(value), lit(""))
    finding = (
        when(name.isin(rules.dropped), "not_dropped")
        .when(name.isin(rules.hashed), when(~is_digest(text), "not_hashed"))
        .when(text.contains("@") & text.rlike("[A-Za-z0-9]@[A-Za-z0-9]"), "email")
    )
    return (
        _explode_json_fields(
            lines.filter(in_events_folder("objectKey")), "line", "objectKey", "lineNo"
        )
        .filter(is_present(value))
        .select("objectKey", "lineNo", "fieldName", finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def find_inconsistent_pseudonyms(transactions: DataFrame, key: HashKey) -> DataFrame:
    """Find IBANs that appear in multiple formats, each of which hashes to a different pseudonym."""
    iban_variants = (
        transactions.groupBy("counterpartyIban")
        .agg(count("*").alias("txCount"))
        .withColumns(
            {
                "standard": normalize_iban("counterpartyIban"),
                "spelling": xxhash64("counterpartyIban"),
            }
        )
        .filter(is_non_empty("standard"))
    )
    return (
        with_skew_safe_windows(
            iban_variants, ["standard"], ["spelling"], spellings=sum_over_key(lit(1))
        )
        .filter(col("spellings") > 1)
        .select(
            key.digest("counterpartyIban").alias("pseudonym"),
            key.digest("standard").alias("standardPseudonym"),
            "txCount",
            "spellings",
        )
    )


def reidentification_risk(transactions: DataFrame) -> DataFrame:
    """Measure k-anonymity per quasi-identifier set: count transactions in groups of one, and under five, accounts."""
    fields = max(QUASI_IDENTIFIER_SETS.values(), key=len)
    num_known_fields = sum(1 - grouping(name) for name in fields)
    groups = (
        transactions.filter(is_non_empty("accountId"))
        .groupingSets(
            [list(identifiers) for identifiers in QUASI_IDENTIFIER_SETS.values()],
            *fields
        )
        .agg(
            num_known_fields.alias("known"),
            count_distinct("accountId").alias("accounts"),
            count("*").alias("rows"),
        )
    )

    def build_summary(level: str) -> Column:
        at_level = col("known") == len(QUASI_IDENTIFIER_SETS[level])

        def count_rows_where(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col("rows"))), lit(0))

        return struct(
            lit(level).alias("knowledge"),
            count_if(at_level).alias("groupCount"),
            count_rows_where(at_level).alias("txCount"),
            count_rows_where(at_level & (col("accounts") == 1)).alias("singledOut"),
            count_rows_where(at_level & (col("accounts") < 5)).alias("belowFive"),
        )

    return groups.agg(
        array(*map(build_summary, QUASI_IDENTIFIER_SETS)).alias("levels")
    ).select(inline("levels"))


def _explode_json_fields(df: DataFrame, text: str, *keep_cols: str) -> DataFrame:
    return parse_json(df, text, VARIANT_MAP, "record").select(
        *keep_cols, explode("record").alias("fieldName", "value")
    )
