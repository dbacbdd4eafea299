"""Test strict JSON parsing. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, to_json

from tallylake.operators.bronze import ExtraField, validate_lines
from tallylake.operators.messages import unwrap_envelopes, validate_payloads
from tallylake.operators.parsing import (
    VARIANT_MAP,
    VARIANT,
    parse_json,
    typed_fields,
    typed_fields_sql,
    build_parse_schema,
)
from tallylake.schemas import BIGINT, BOOLEAN, STRING, schema
from tests.support import (
    ABSENT,
    make_text_df,
    collect_dicts,
    make_file_lines,
    frame,
    parse_json_object,
    collect_as_map,
    make_message,
    payload,
    transaction,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    '[{"a": 1}]',
    '"{}"',
    '""',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": NaN}',
    '{"a": 1, "b": [1,]}',
    '{"a": 1, "b": "\\q"}',
    '{"a": "line\nbreak"}',
    '{"a": 1} tail',
    '{"a": 1}, {"a": 2}',
    '{"a": 1} // note',
    '],"found":[{"transactionId":"t2","occurredAt":"2024-03-02T10:00:00Z","amountCents":5}',
    '{"transactionId":"t3","occurredAt":"2024-03-03T10:00:00Z","amountCents":5}],"x":[1',
    '{"a": 1}, {"a": true}],"x":[1',
    '{"a": 1}, {"a": true}]} ',
    '{"a": 1}],"closed":true} ',
]
DUPLICATE_KEY_JSON = ['{"a": {"k": 1, "k": 2}}', '{"a": 1, "m": [{"k": 1, "k": 2}]}']


@pytest.mark.parametrize(
    "shape",
    [VARIANT_MAP, schema(a=STRING), schema(a=VARIANT)],
    ids=["open", "text", "variant"],
)
def test_parse_json_returns_null_unless_input_is_single_valid_object(shape):
    parsed_df = parse_json(
        make_text_df([*INVALID_JSON_OBJECTS, "{}", ' \n{"a": 1}\t']),
        "text",
        shape,
        "value",
    )
    assert values(parsed_df.filter(col("value").isNotNull()), "text") == [
        ' \n{"a": 1}\t',
        "{}",
    ]


@pytest.mark.parametrize("shape", [VARIANT_MAP, schema(a=STRING)], ids=["open", "text"])
def test_json_validity_matches_python_on_single_character_mutations(shape):
    valid_json = json.dumps(
        {
            "a": "ü\n",
            "number": -120,
            "list": [1.5e-7, {"key": None, "flag": True}],
            "empty": {},
        }
    )
    chars = [*'{}[]",:\\ \t\n\x00\x0c\u00a00-+.eu/', ""]
    texts = sorted(
        {
            valid_json[:pos] + char + valid_json[pos + skip :]
            for pos in range(99)
            for char in chars
            for skip in (0, 1)
        }
    )
    parsed_df = parse_json(make_text_df(texts), "text", shape, "value").filter(
        col("value").isNotNull()
    )
    assert values(parsed_df, "text") == [
        text for text in texts if parse_json_object(text) is not None
    ]


def parse_via_view(session, texts: list[str | None], target_schema) -> list[tuple]:
    session.createDataFrame(zip(texts), "text string").createOrReplaceTempView("texts")
    return values(
        session.sql(typed_fields_sql("texts", "text", target_schema, ["text"])),
        "text",
        *target_schema.names,
    )


def test_sql_and_dataframe_parsers_agree_with_default_session_config(spark):
    texts = INVALID_JSON_OBJECTS + DUPLICATE_KEY_JSON
    assert parse_via_view(spark.newSession(), texts, schema(a=BIGINT)) == sorted(
        zip(DUPLICATE_KEY_JSON, [None, 1])
    )
    for parse_schema in (VARIANT_MAP, schema(a=STRING), schema(a=VARIANT)):
        parsed_df = parse_json(
            spark.newSession().createDataFrame(zip(texts), "text string"),
            "text",
            parse_schema,
            "value",
        )
        assert values(parsed_df.filter(col("value").isNotNull()), "text") == sorted(
            DUPLICATE_KEY_JSON
        )


def test_sql_view_casts_numbers_and_booleans_like_dataframe_parser(spark):
    literals = [
        '"12"',
        "12",
        "12.0",
        "1e2",
        "-0",
        str(2**63),
        "true",
        '"true"',
        '""',
        "null",
        "[1]",
        '{"b": false}',
    ]
    texts = [
        f'{{"a": {first}, "b": {second}}}' for first in literals for second in literals
    ]
    texts += [
        f'{{"a": {first}, "a": {second}}}'
        for first in ("7", '"x"')
        for second in ("8", '"y"', "null")
    ]
    target_schema = schema(a=BIGINT, b=BOOLEAN)
    parsed_df = parse_json(
        make_text_df(texts), "text", build_parse_schema(target_schema), "value"
    )
    expected = values(
        parsed_df.withColumns(typed_fields(col("value"), target_schema)),
        "text",
        "a",
        "b",
    )
    assert parse_via_view(spark.newSession(), texts, target_schema) == expected


def test_variant_map_preserves_all_values():
    fields = {
        "a": None,
        "A": [1, {"b": None}],
        "a.b": 10**30,
        "": "ü\n",
        "damaged": 0.1,
        "closed": False,
    }
    parsed_df = parse_json(
        make_text_df([json.dumps(fields)]), "text", VARIANT_MAP, "value"
    )
    assert json.loads(parsed_df.select(to_json("value")).first()[0]) == fields


def test_duplicate_keys_keep_last_value():
    parsed_df = parse_json(
        make_text_df(['{"a": "first", "b": {"k": 1, "k": 2}, "a": "last"}']),
        "text",
        VARIANT_MAP,
        "value",
    )
    assert parsed_df.select(to_json("value")).first()[0] == '{"b":{"k":2},"a":"last"}'


def test_object_payload_is_rejected_only_for_missing_or_falsy_id():
    rejected_ids = [ABSENT, None, "", 0, 0.0, False]
    accepted_ids = ["0", "false", " ", 7, True]
    payloads = [
        payload(n, transaction(tx_id, occurredAt=None))
        for n, tx_id in enumerate(rejected_ids + accepted_ids)
    ]
    results = values(
        validate_payloads(frame("webhook_payloads", payloads)),
        "requestId",
        "reason",
        "transactionId",
    )
    assert [result[1:] for result in results] == [
        *[("missing_id", None)] * len(rejected_ids),
        *((None, text) for text in ["0", "false", " ", "7", "true"]),
    ]


def test_validate_payloads_distinguishes_non_objects_from_invalid_json():
    reasons = {
        "[]": "not_object",
        "null": "not_object",
        "": "not_json",
        '{"TransactionId": "t1"}': "missing_id",
    }
    payloads_df = frame(
        "webhook_payloads", [payload(n, body) for n, body in enumerate(reasons)]
    )
    assert collect_as_map(validate_payloads(payloads_df), "body", "reason") == reasons


def test_type_mismatch_does_not_affect_other_fields():
    input_tx = transaction(
        12, amountCents="12", balanceAfterCents=1.5, isInternal="true", status=True
    )
    [row] = collect_dicts(
        unwrap_envelopes(frame("queue_messages", [make_message(1, input_tx)]))
    )
    expected_tx = transaction(
        "12", amountCents=None, balanceAfterCents=None, isInternal=None, status="true"
    )
    assert row == {"queueSeq": 1, "outcome": "ok", "MessageId": "m1", **expected_tx}


def test_validate_lines_reports_first_failure_reason_and_skips_blank_lines():
    lines = make_file_lines(
        "file",
        transaction(amountCents=None),
        " \t",
        '{"transactionId": "t1"',
        transaction("", amountCents=2**63),
        transaction("", occurredAt=None),
        transaction(occurredAt=ABSENT),
        transaction(occurredAt="2024-02-30"),
    )
    assert collect_as_map(
        validate_lines(frame("bronze_lines", lines)), "lineNo", "reason"
    ) == {
        1: None,
        3: "unreadable",
        4: "mistyped",
        5: "missing_id",
        6: "missing_date",
        7: "bad_date",
    }


@pytest.mark.parametrize(
    "text",
    [
        "a:a",
        "a b:a:string",
        "a:a[0]:string",
        "a:a:date",
        "Day:a:string",
        "line:a:string",
    ],
)
def test_extra_field_requires_valid_unreserved_names_and_supported_type(text):
    with pytest.raises(ValueError):
        ExtraField.parse(text)
