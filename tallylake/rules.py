"""Field rules that define which transaction fields are required, hashed or dropped during bronze ingestion."""

import json
import re
from collections.abc import Mapping

# Supported rule actions. "partition-key" marks a field as required and leaves its value unchanged.
KEEP, HASH, DROP, REQUIRE = ACTIONS = ("keep", "hash", "drop", "partition-key")

SELECTOR_PATTERN = r"\$\.[A-Za-z0-9_]+"


class InvalidRulesError(ValueError):
    """Raised for an invalid rule set, before any data is read."""


class FieldRules:
    """A validated, ordered mapping from selectors such as ``$.accountId`` to actions.

    Selectors refer to top-level fields and are case-sensitive. The rules are not an allowlist: fields without
    a rule pass through unchanged.
    """

    def __init__(self, rules: Mapping[str, str]):
        if not isinstance(rules, Mapping):
            raise InvalidRulesError(
                "rules must be an object that maps selectors to actions"
            )
        errors = [
            f"{name!r} is not a top-level selector"
            for name in rules
            if not re.fullmatch(SELECTOR_PATTERN, str(name))
        ]
        errors += [
            f"{name!r} has the unknown action {rules[name]!r}"
            for name in rules
            if rules[name] not in ACTIONS
        ]
        if errors:
            raise InvalidRulesError("; ".join(errors))
        self.actions = {
            selector.removeprefix("$."): action for selector, action in rules.items()
        }

    @classmethod
    def from_json(cls, text: str | None) -> "FieldRules":
        if text is None:
            raise InvalidRulesError("no rules are set")
        try:
            return cls(json.loads(text))
        except json.JSONDecodeError as error:
            raise InvalidRulesError(f"rules are not valid JSON: {error}") from error

    @property
    def required(self) -> list[str]:
        return self._fields(REQUIRE)

    @property
    def hashed(self) -> list[str]:
        return self._fields(HASH)

    @property
    def dropped(self) -> list[str]:
        return self._fields(DROP)

    def _fields(self, target_action: str) -> list[str]:
        return [
            field for field, action in self.actions.items() if action == target_action
        ]


# Default policy: require an event time, hash identifiers and drop free-text fields.
DEFAULT_RULES = FieldRules(
    {
        "$.occurredAt": REQUIRE,
        "$.accountId": HASH,
        "$.customerId": HASH,
        "$.counterpartyIban": HASH,
        "$.description": DROP,
        "$.counterpartyName": DROP,
        "$.bankReference": DROP,
    }
)
