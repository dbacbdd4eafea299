"""Test column expressions against the Python standard library. Keys and malformed strings are synthetic."""

import base64
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallylake import HashKey
from tallylake.functions.dates import (
    parse_epoch_seconds,
    is_iso_timestamp,
    parse_date_prefix,
    utc_date,
    format_utc_timestamp,
)
from tallylake.functions.folders import is_day_partition_path, has_date_partition
from tallylake.functions.text import is_base64, normalize_iban, to_base64, decode_url
from tests.support import KEY, digest, evaluate_expression, settings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("secret", ["k", "x" * 64, "x" * 65, "schlüssel"])
def test_digest_matches_hmac_sha256_for_any_key_length(secret):
    texts = ["account-1", "", " ", "Müller", "\U0001f600", "long" * 10_000]
    assert evaluate_expression(HashKey(secret).digest("text"), [*texts, None]) == [
        *(digest(text, secret) for text in texts),
        None,
    ]


def test_digest_matches_rfc_4231_test_case_2():
    expected = "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"
    assert evaluate_expression(
        HashKey("Jefe").digest("text"), ["what do ya want for nothing?"]
    ) == [expected]


def test_existing_digest_is_not_rehashed():
    hashed = digest("a")
    actual = evaluate_expression(
        KEY.digest_unless_hashed("text"), ["a", hashed, hashed.upper(), None]
    )
    assert actual == [hashed, hashed, digest(hashed.upper()), None]


@pytest.mark.parametrize("secret", ["", b"", None])
def test_hash_key_requires_non_empty_secret(secret):
    with pytest.raises(ValueError, match="key is required"):
        HashKey(secret)


def test_parse_date_prefix_returns_sender_local_date():
    assert evaluate_expression(
        parse_date_prefix("text"),
        ["2024-03-15T23:30:00-05:00", "2024-02-29", "2024-03-151"],
    ) == [
        date(2024, 3, 15),
        date(2024, 2, 29),
        date(2024, 3, 15),
    ]


def test_parse_date_prefix_returns_null_for_invalid_prefix():
    texts = [
        None,
        "",
        "2024",
        "2024-03",
        "2023-02-29",
        "2024-3-5T10",
        " 2024-03-15",
        "+024-03-15",
        "0000-01-01",
    ]
    assert evaluate_expression(parse_date_prefix("text"), texts) == [None] * len(texts)


def test_parse_date_prefix_matches_python_on_one_or_two_character_mutations():
    def parse_with_python(text: str) -> date | None:
        with suppress(ValueError):
            return (
                date.fromisoformat(text[:10])
                if re.match(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )

    def generate_mutations(text: str) -> set[str]:
        return {
            text[:pos] + char + text[pos + 1 :]
            for pos in range(11)
            for char in "03 +-T\t\x7f\u0663"
        }

    texts = sorted(
        {
            text
            for mutated in generate_mutations("2000-02-29T10")
            for text in generate_mutations(mutated)
        }
    )
    assert evaluate_expression(parse_date_prefix("text"), texts) == list(
        map(parse_with_python, texts)
    )


def test_parse_epoch_seconds_applies_offset_and_ignores_fractional_seconds():
    texts = [
        "2024-03-15T23:30:00-05:00",
        "2024-03-31T02:30:59Z",
        "1969-12-31T23:59:59+05:45",
    ]
    expected = [datetime.fromisoformat(text).timestamp() for text in texts]
    assert evaluate_expression(parse_epoch_seconds("text"), texts) == expected
    assert (
        evaluate_expression(
            parse_epoch_seconds("text"),
            [f"{text[:19]}.999999999999{text[19:]}" for text in texts],
        )
        == expected
    )


def test_timestamp_requires_valid_date_full_time_and_time_zone():
    texts = [
        "2024-03-15",
        "2024-03-15T10:00:00",
        "2024-03-15T10:00Z",
        "2024-02-30T10:00:00Z",
        "2024-03-15T24:00:00Z",
    ]
    assert evaluate_expression(parse_epoch_seconds("text"), texts) == [None] * len(
        texts
    )
    assert evaluate_expression(is_iso_timestamp("text"), texts) == [False] * len(texts)


def test_utc_conversions_ignore_session_time_zone(spark):
    texts = ["2024-03-15T23:30:00.007Z", "1969-12-31T23:59:59.999Z"]
    timestamp = col("text").cast("timestamp")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate_expression(format_utc_timestamp(timestamp), texts) == texts
        assert evaluate_expression(utc_date(timestamp), texts) == [
            date(2024, 3, 15),
            date(1969, 12, 31),
        ]


def test_only_padded_standard_base64_is_valid():
    valid = ["", "QQ==", "QUI=", "QUJD", "+/+/"]
    invalid = ["QQ", "Q===", "QQ=A", "QUJ\n", "QU D", "-_-_", "QUü"]
    assert evaluate_expression(is_base64("text"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_base64_is_encoded_without_line_breaks():
    text = "ü" * 500
    assert evaluate_expression(to_base64("text"), [text]) == [
        base64.b64encode(text.encode()).decode()
    ]


def test_decode_url_returns_null_for_malformed_escapes_and_invalid_utf8():
    cases = {
        "a+b%2B%3D": "a b+=",
        "%C3%BC": "ü",
        "%EF%BF%BD": "�",
        "100%": None,
        "%+1": None,
        "%FF": None,
    }
    assert evaluate_expression(decode_url("text"), list(cases)) == list(cases.values())


def test_is_day_partition_path_is_stricter_than_has_date_partition():
    object_keys = [
        "events/year=2024/month=02/day=30/a",
        "x/day=01/month=02/year=2024",
        "events/year=2024/month=2/day=01/",
    ]
    assert evaluate_expression(has_date_partition("text"), [*object_keys, None]) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate_expression(is_day_partition_path("text"), object_keys) == [
        True,
        False,
        False,
    ]


def test_normalize_iban_only_removes_spaces_and_uppercases_ascii():
    assert evaluate_expression(normalize_iban("text"), ["xx00 1\tä"]) == ["XX001\tä"]
