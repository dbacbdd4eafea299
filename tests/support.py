"""Input row builders and result comparison helpers. All people, accounts and keys here are synthetic."""

import base64
import gzip
import hmac
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallylake import HashKey, Lake
from tallylake.schemas import INPUT_SCHEMAS

SECRET = "test-key"
KEY = HashKey(SECRET)
START = datetime(2024, 3, 15, 12, tzinfo=UTC)

# Sentinel: pass as a field's value to omit the field.
ABSENT = object()


def digest(text: str, secret: str = SECRET) -> str:
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


def transaction(transaction_id="t1", **changes) -> dict:
    defaults = {
        "transactionId": transaction_id,
        "accountId": "account-1",
        "customerId": "customer-1",
        "occurredAt": "2024-03-15T09:05:00Z",
        "settledAt": "2024-03-16T06:00:00Z",
        "amountCents": -1200,
        "currency": "EUR",
        "balanceAfterCents": 50000,
        "balanceCurrency": "EUR",
        "description": "bread and milk",
        "transactionType": "PAYMENT",
        "status": "settled",
        "accountBic": "TESTDE2A",
        "counterpartyName": "Fennel Foods",
        "counterpartyIban": "XX00111122223333",
        "counterpartyBic": "TESTNL2B",
        "bankReference": None,
        "eventId": "event-1",
        "isInternal": False,
    }
    return {
        name: value
        for name, value in (defaults | changes).items()
        if value is not ABSENT
    }


def as_json(value) -> str | None:
    """Serialize a dict to JSON. Other values are returned unchanged so tests can pass malformed JSON."""
    return json.dumps(value) if isinstance(value, dict) else value


def parse_json_object(text) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def envelope(content, message_id="m1") -> str:
    return json.dumps(
        {"Type": "Notification", "MessageId": message_id, "Message": as_json(content)}
    )


def encoded(content: str | bytes) -> str:
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def event(seq: int, transaction_id="t1", **changes) -> dict:
    return {
        "messageSeq": seq,
        "receivedAt": START + timedelta(seconds=seq),
    } | transaction(transaction_id, **changes)


def payload(seq: int, body) -> dict:
    return {
        "requestId": seq,
        "receivedAt": START + timedelta(seconds=seq),
        "body": as_json(body),
    }


def make_message(seq: int, content=None, **changes) -> dict:
    return {
        "queueSeq": seq,
        "sentAt": START + timedelta(seconds=seq),
        "body": envelope(content, f"m{seq}"),
    } | changes


def record(seq: int, content=None, **changes) -> dict:
    arrival_ms = int(START.timestamp() + seq) * 1000
    data = encoded(envelope(content, f"m{seq}"))
    return {
        "recordId": f"r{seq}",
        "approximateArrivalTimestamp": arrival_ms,
        "data": data,
    } | changes


def object_key(day: str, name: str = "a.json") -> str:
    return "events/year={}/month={}/day={}/".format(*day.split("-")) + name


def make_file_lines(key: str, *contents, written: int = 0) -> list[dict]:
    written_at = START + timedelta(hours=written)
    return [
        {
            "objectKey": key,
            "lineNo": line_no,
            "writtenAt": written_at,
            "line": as_json(content),
        }
        for line_no, content in enumerate(contents, start=1)
    ]


def make_notification(seq: int, *keys, **changes) -> dict:
    body = json.dumps({"Records": [{"s3": {"object": {"key": key}}} for key in keys]})
    return {
        "noticeSeq": seq,
        "sentAt": START + timedelta(seconds=seq),
        "body": body,
    } | changes


def frame(table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return SparkSession.active().createDataFrame(
        _arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_text_df(texts: list[str | None]) -> DataFrame:
    """Create a DataFrame with each string in ``text`` and its list position in ``index``."""
    table = pa.table({"index": range(len(texts)), "text": pa.array(texts, pa.string())})
    return SparkSession.active().createDataFrame(table)


def evaluate_expression(expression: Column, texts: list[str | None]) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    return [
        row["value"]
        for row in collect_dicts(
            make_text_df(texts).orderBy("index").select(expression.alias("value"))
        )
    ]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each named table in ``folder``."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the columns (default: all), sorted nulls last: scalars if one is named, otherwise tuples."""
    collected = [
        tuple(row.values())
        for row in collect_dicts(rows.select(*columns or rows.columns))
    ]
    collected.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def collect_as_map(rows: DataFrame, key: str, value: str) -> dict:
    pairs = values(rows, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_data_files(folder: str) -> dict[str, bytes]:
    """Return the contents of each part file under ``folder`` by relative path, decompressing gzip files."""
    root = local_path(folder)
    files = (path for path in root.rglob("*part-*") if not path.name.startswith("."))
    contents = {str(path.relative_to(root)): path.read_bytes() for path in files}
    return {
        path: gzip.decompress(data) if path.endswith(".gz") else data
        for path, data in contents.items()
    }


def read_silver_files(lake: Lake) -> dict[str, bytes]:
    """Like ``read_data_files``, but limited to the ``rows`` directory of each silver part."""
    prefixes = tuple(f"{part.folder}/rows/" for part in lake.silver.parts())
    return {
        path: content
        for path, content in read_data_files(lake.silver.path).items()
        if path.startswith(prefixes)
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result, in any order. Doubles may differ by rounding."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]

    def get_exact_rows(table: pa.Table) -> list[tuple]:
        return [tuple(row.values()) for row in table.select(exact_columns).to_pylist()]

    def get_non_null_values(table: pa.Table, name: str) -> dict[tuple, float]:
        return {
            row: value
            for row, value in zip(get_exact_rows(table), table[name].to_pylist())
            if value is not None
        }

    assert Counter(get_exact_rows(actual)) == Counter(get_exact_rows(expected))
    for name in double_columns:
        assert get_non_null_values(actual, name) == pytest.approx(
            get_non_null_values(expected, name), rel=1e-9
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, method: str):
    """Patch ``method`` to raise ``SimulatedCrash`` and assert that the block fails with that error."""
    with patch.object(owner, method, side_effect=SimulatedCrash("stopped by the test")):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def settings(spark: SparkSession, changed: dict):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))
