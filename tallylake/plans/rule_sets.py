"""Validate the configured rule sets. They are processed as DataFrame rows, so there can be any number of them."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    map_entries,
    nullif,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tallylake.functions.json_values import as_string
from tallylake.operators.parsing import VARIANT_MAP, parse_json
from tallylake.rules import ACTIONS, SELECTOR_PATTERN
from tallylake.sources.scratch import materialize

logger = logging.getLogger(__name__)


def validate_rule_sets(rule_sets_df: DataFrame) -> DataFrame:
    """Parse ``rulesJson`` and return each ``ruleSet`` with its ``rules`` and a ``fault`` message, null if valid.

    Rules are structs of ``fieldName`` and ``action``, in declaration order.
    """

    def parse_rule(entry: Column) -> Column:
        field_name = substr(entry["key"], lit(len("$.") + 1))
        return struct(
            field_name.alias("fieldName"), as_string(entry["value"]).alias("action")
        )

    def get_rule_error(entry: Column) -> Column:
        selector, action = entry["key"], entry["value"]
        return (
            when(
                ~selector.rlike(rf"\A{SELECTOR_PATTERN}\z"),
                format_string("'%s' is not a top-level selector", selector),
            )
            .when(as_string(action).isin(*ACTIONS), None)
            .otherwise(
                format_string(
                    "'%s' has the unknown action %s", selector, to_json(action)
                )
            )
        )

    entries = map_entries("written")
    error_message = (
        when(col("rulesJson").isNull(), "no rules are set")
        .when(
            entries.isNull(),
            "rules must be a JSON object that maps selectors to actions",
        )
        .otherwise(
            nullif(array_join(transform(entries, get_rule_error), "; "), lit(""))
        )
    )
    parsed_df = parse_json(rule_sets_df, "rulesJson", VARIANT_MAP, "written")
    return parsed_df.select(
        "ruleSet",
        transform(entries, parse_rule).alias("rules"),
        error_message.alias("fault"),
    )


def load_rule_sets(rule_sets_df: DataFrame) -> DataFrame:
    """Return the ``ruleSet`` and ``rules`` of the valid rule sets, after logging the error for each invalid one."""
    validated_df = materialize(validate_rule_sets(rule_sets_df))
    for name, error_message in (
        validated_df.select("ruleSet", "fault").dropna(subset="fault").toLocalIterator()
    ):
        logger.warning("rule set %r is not applied: %s", name, error_message)
    return validated_df.filter(col("fault").isNull()).drop("fault")
