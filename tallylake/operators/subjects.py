"""Extract the data subject (transaction and customer ids) from stored text, with a fallback for malformed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

from tallylake.functions.json_values import as_string
from tallylake.operators.parsing import VARIANT, parse_json
from tallylake.schemas import STRING, schema

SUBJECT_SCHEMA = schema(transactionId=STRING, customerId=STRING)


def subject_of_transaction(rows: DataFrame, text: str) -> DataFrame:
    """Add ``transactionId`` and ``customerId`` from a column expected to contain a JSON transaction."""
    return _with_subject(parse_json(rows, text, SUBJECT_SCHEMA, "_subject"), text)


def extract_envelope_subject(rows: DataFrame, text: str) -> DataFrame:
    """Add ``transactionId`` and ``customerId`` from an envelope column, which may also hold unwrapped transactions."""
    message = col("_envelope.Message")
    rows = parse_json(rows, text, schema(Message=VARIANT), "_envelope")
    transaction_json = when(message.isNull(), col(text)).otherwise(as_string(message))
    return _with_subject(
        parse_json(rows, transaction_json, SUBJECT_SCHEMA, "_subject"), text
    ).drop("_envelope")


def _with_subject(rows: DataFrame, text: str) -> DataFrame:
    parsed = col("_subject")
    fields = {
        name: when(parsed.isNotNull(), parsed[name]).otherwise(
            _extract_string_field(text, name)
        )
        for name in SUBJECT_SCHEMA.names
    }
    return rows.withColumns(fields).drop("_subject")


def _extract_string_field(text: str, field_name: str) -> Column:
    """Extract the field's first complete, escape-free string value by regex, at any level of JSON string nesting."""
    return nullif(
        regexp_extract(text, rf'"{field_name}(\\*)"\s*:\s*\1"([^"\\]*)\1"', 2), lit("")
    )
