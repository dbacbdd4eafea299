"""A PySpark data lake for bank-transaction events: ingest, pseudonymise, deduplicate, aggregate and audit."""

from tallylake.functions.hashing import HashKey
from tallylake.rules import DEFAULT_RULES, FieldRules
from tallylake.sources.lake import Lake

__all__ = ["DEFAULT_RULES", "FieldRules", "HashKey", "Lake"]
