"""Test field rules, and compare per-record queries with plain Python references. Malformed inputs are synthetic."""

import base64
import binascii
import json
import random
from contextlib import suppress

import pytest

from tallylake import DEFAULT_RULES, FieldRules
from tallylake.operators.delivery import decode_records, transform_records
from tallylake.operators.pseudonymize import pseudonymize
from tallylake.plans.rule_sets import validate_rule_sets, load_rule_sets
from tallylake.queries import ingest, privacy
from tallylake.rules import InvalidRulesError
from tallylake.sources.inputs import read_input
from tests.support import (
    KEY,
    collect_dicts,
    digest,
    encoded,
    event,
    frame,
    read_input_rows,
    parse_json_object,
    collect_as_map,
    payload,
    record,
    transaction,
    values,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def decoded(data: str) -> bytes | None:
    try:
        return base64.b64decode(data, validate=True)
    except binascii.Error:
        return None


def to_text(value) -> str:
    return value if isinstance(value, str) else json.dumps(value)


def expected_fields_after_rules(fields: dict, rules: FieldRules) -> dict:
    passthrough = {
        name: value
        for name, value in fields.items()
        if name not in rules.hashed + rules.dropped
    }
    return passthrough | {
        name: digest(to_text(fields[name]))
        for name in rules.hashed
        if fields.get(name) is not None
    }


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        (None, "no rules"),
        ('{"$.accountId": "ha', "not valid JSON"),
        ('["$.accountId"]', "must be an object"),
        ('{"$.accountId": "mask"}', "unknown action"),
        ('{"$.accountId": "Hash"}', "unknown action"),
        ('{"$.device.kind": "drop"}', "top-level selector"),
        ('{"accountId": "drop"}', "top-level selector"),
    ],
)
def test_invalid_rules_raise_descriptive_error(text, fault):
    with pytest.raises(InvalidRulesError, match=fault):
        FieldRules.from_json(text)


def test_invalid_rule_sets_are_logged_and_skipped(spark, odd_dir, caplog):
    rules_df = read_input(spark, odd_dir, "field_rules")
    errors = collect_as_map(
        validate_rule_sets(rules_df).dropna(subset="fault"), "ruleSet", "fault"
    )
    assert values(load_rule_sets(rules_df), "ruleSet") == ["empty", "strict", "wide"]
    assert sorted(errors) == ["line_break", "list", "nested", "no_action", "unset"]
    assert all(error in caplog.text for error in errors.values())


def test_rules_on_typed_rows_are_case_sensitive_and_fail_in_declaration_order(spark):
    actions = {
        "$.eventId": "partition-key",
        "$.absent": "partition-key",
        "$.amountCents": "hash",
        "$.STATUS": "drop",
    }
    events_df = frame(
        "transaction_events", [event(1, eventId=None), event(2, eventId="")]
    )
    pseudonymized_df = pseudonymize(events_df, FieldRules(actions), KEY)
    assert pseudonymized_df.columns == [*events_df.columns, "failedField"]
    assert collect_as_map(pseudonymized_df, "messageSeq", "failedField") == {
        1: "eventId",
        2: "absent",
    }
    assert pseudonymized_df.first().amountCents == digest("-1200")


def test_duplicate_or_escaped_json_keys_cannot_bypass_rules(spark):
    message = '{"occurredAt": 1, "accountId": "first", "accountId": "last", "descri\\u0070tion": "private"}'
    [row] = collect_dicts(
        transform_records(
            frame("delivery_records", [record(1, message)]), DEFAULT_RULES, KEY
        ).drop("record")
    )
    assert (
        base64.b64decode(row["data"]).decode()
        == f'{{"occurredAt":1,"accountId":"{digest("last")}"}}\n'
    )


def test_whole_float_amount_is_not_coerced_to_integer(spark):
    records_df = frame("delivery_records", [record(1, transaction(amountCents=-12.0))])
    assert b'"amountCents":-12.0,' in base64.b64decode(
        transform_records(records_df, DEFAULT_RULES, KEY).first().data
    )


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    rng = random.Random(0)
    contents = [
        bytes(rng.choices(b"a\x00\x80\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff", k=6))
        for _ in range(2000)
    ]
    records_df = frame(
        "delivery_records",
        [record(n, data=encoded(content)) for n, content in enumerate(contents)],
    )
    expected = {
        f"r{n}": content.decode(errors="replace") for n, content in enumerate(contents)
    }
    assert (
        collect_as_map(decode_records(records_df), "recordId", "decodedText")
        == expected
    )


def test_decode_records(spark, data_dir):
    rows_by_id = {
        row["recordId"]: row
        for row in collect_dicts(ingest.decode_records(spark, data_dir))
    }
    for input_row in read_input_rows(data_dir, "delivery_records"):
        row, content = rows_by_id.pop(input_row["recordId"]), decoded(input_row["data"])
        expected = (
            (False, None, None)
            if content is None
            else (True, len(content), content.decode(errors="replace"))
        )
        assert (row["valid"], row["byteCount"], row["decodedText"]) == expected
        assert (
            round(row["arrivedAt"].timestamp() * 1000)
            == input_row["approximateArrivalTimestamp"]
        )
    assert not rows_by_id


def test_transform_records(spark, data_dir):
    rows_by_id = {
        row.pop("recordId"): row
        for row in collect_dicts(ingest.transform_records(spark, data_dir))
    }
    for input_row in read_input_rows(data_dir, "delivery_records"):
        row = rows_by_id.pop(input_row["recordId"])
        envelope = (
            parse_json_object(
                (decoded(input_row["data"]) or b"").decode(errors="replace")
            )
            or {}
        )
        fields = parse_json_object(envelope.get("Message")) or {}
        if fields.get("occurredAt") is None:
            assert row == {
                "result": "ProcessingFailed",
                "data": input_row["data"],
                "accountId": None,
                "fieldNames": None,
            }
            continue
        expected = expected_fields_after_rules(fields, DEFAULT_RULES)
        line, rest = decoded(row.pop("data")).split(b"\n")
        assert (json.loads(line), rest) == (expected, b"")
        assert row == {
            "result": "Ok",
            "accountId": expected.get("accountId"),
            "fieldNames": ",".join(sorted(expected)),
        }
    assert not rows_by_id


def test_apply_rule_sets(spark, data_dir):
    rule_sets = {}
    for rule_config in read_input_rows(data_dir, "field_rules"):
        with suppress(InvalidRulesError):
            rule_sets[rule_config["ruleSet"]] = FieldRules.from_json(
                rule_config["rulesJson"]
            )
    bodies = {
        input_row["requestId"]: parse_json_object(input_row["body"])
        for input_row in read_input_rows(data_dir, "webhook_payloads")
    }
    rows = collect_dicts(ingest.apply_rule_sets(spark, data_dir))
    expected_keys = [
        (name, request_id)
        for name in rule_sets
        for request_id, body in bodies.items()
        if body is not None
    ]
    assert sorted((row["ruleSet"], row["requestId"]) for row in rows) == sorted(
        expected_keys
    )
    for row in rows:
        rules, fields = rule_sets[row["ruleSet"]], bodies[row["requestId"]]
        assert row["failedField"] == next(
            (name for name in rules.required if fields.get(name) is None), None
        )
        if row["failedField"]:
            assert (row["record"], row["fieldNames"], row["digests"]) == (
                None,
                None,
                None,
            )
            continue
        expected = expected_fields_after_rules(fields, rules)
        assert json.loads(row["record"]) == expected
        assert row["fieldNames"] == ",".join(sorted(expected))
        assert row["digests"] == ",".join(
            f"{name}={expected[name]}"
            for name in sorted(expected.keys() & rules.hashed)
        )


def test_supports_more_than_10000_rule_sets(spark, tmp_path, large_plans):
    rule_configs = [
        {"ruleSet": str(n), "rulesJson": json.dumps({f"$.f{n}": "hash"})}
        for n in range(10_001)
    ]
    data_dir = write_tables(
        tmp_path,
        field_rules=rule_configs,
        webhook_payloads=[payload(1, {"f10000": "x"})],
    )
    digests = collect_as_map(
        ingest.apply_rule_sets(spark, data_dir), "ruleSet", "digests"
    )
    assert digests == dict.fromkeys(map(str, range(10_000)), "") | {
        "10000": f"f10000={digest('x')}"
    }
    assert values(privacy.rule_usage(spark, data_dir), "matches") == [0] * 10_000 + [1]


def test_webhook_publish(spark, data_dir):
    payloads = read_input_rows(data_dir, "webhook_payloads")
    accepted = {
        input_row["requestId"]: input_row
        for input_row in payloads
        if (parse_json_object(input_row["body"]) or {}).get("transactionId")
    }
    rows = collect_dicts(ingest.webhook_publish(spark, data_dir, topic="feed"))
    assert sorted(row["requestId"] for row in rows) == sorted(accepted)
    assert len({row["MessageId"] for row in rows} - {None}) == len(rows)
    for row in rows:
        input_row = accepted[row["requestId"]]
        fields = json.loads(input_row["body"])
        assert (row["Type"], row["TopicArn"], json.loads(row["Message"])) == (
            "Notification",
            "feed",
            fields,
        )
        assert row["Timestamp"] == input_row["receivedAt"].isoformat(
            timespec="milliseconds"
        ).replace("+00:00", "Z")
        assert (row["transactionId"], row["fieldNames"]) == (
            to_text(fields["transactionId"]),
            ",".join(sorted(fields)),
        )
