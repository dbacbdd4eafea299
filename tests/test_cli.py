"""In-process tests for the CLI. All keys and inputs are synthetic."""

from pathlib import Path

import pytest

from tallylake import Lake
from tallylake.cli import COMMANDS, NEXT_SECRET_ENV_VAR, SECRET_ENV_VAR, STREAMS, main
from tallylake.operators.gold import SPEND, VOLUME
from tallylake.queries.index import QUERIES
from tallylake.streaming.balances import balances_table
from tests.support import (
    SECRET,
    START,
    as_json,
    digest,
    event,
    local_path,
    make_message,
    make_notification,
    object_key,
    payload,
    record,
    transaction,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, sql_lake: Lake, monkeypatch):
    """Yield a function that runs a CLI command against the test lake."""
    monkeypatch.setenv(SECRET_ENV_VAR, SECRET)
    yield lambda *args: main(
        [
            *map(str, args),
            "--lake",
            sql_lake.root,
            "--database",
            sql_lake.catalog.database,
        ]
    )
    spark.catalog.setCurrentDatabase("default")


def test_generate_ingest_reports_and_sql_end_to_end(spark, sql_lake, run, tmp_path):
    main(["generate", "--data", str(tmp_path), "--count", "20"])
    run("ingest", "--data", tmp_path)
    run("reports")
    count_queries = [
        "SELECT count(*) AS n FROM bronze_transactions",
        "SELECT sum(txCount) FROM report_daily_volume_by_type",
    ]
    run("sql", " UNION ALL ".join(count_queries), "--output", tmp_path / "counts")
    assert values(spark.read.parquet(str(tmp_path / "counts")), "n") == [20, 20]


def test_external_bronze_files_are_refreshed_backfilled_and_streamed(
    sql_lake, run, tmp_path
):
    def add_file(name: str) -> None:
        path = tmp_path / object_key("2024-03-15", f"{name}.json")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(as_json(transaction(name, channel=name)) + "\n")

    write_tables(
        tmp_path,
        file_notifications=[
            make_notification(1, object_key("2024-03-15", "notified.json"))
        ],
    )
    add_file("notified")
    add_file("lost")
    run("refresh", "--data", tmp_path, "--files", tmp_path)
    run("follow-notices", "--data", tmp_path, "--files", tmp_path, "--drain")
    assert values(sql_lake.gold.read(VOLUME), "txCount") == [1]
    run("backfill", "--data", tmp_path, "--files", tmp_path)
    add_file("archived")
    run("archive", tmp_path / "archive", "--files", tmp_path)
    run("replay-days", "2024-03-15", "--archive", tmp_path / "archive")
    run("add-columns", "channel:channel:string", "--archive", tmp_path / "archive")
    add_file("streamed")
    run("follow-bronze", "--files", tmp_path, "--drain")
    assert values(sql_lake.silver.read(), "channel") == [
        "archived",
        "lost",
        "notified",
        "streamed",
    ]
    assert values(sql_lake.gold.read(VOLUME), "txCount") == [4]


def test_individual_stage_and_recovery_commands(sql_lake, run, tmp_path, capsys):
    write_tables(
        tmp_path,
        webhook_payloads=[payload(1, "[]")],
        queue_messages=[
            make_message(1, body=as_json(transaction())),
            make_message(2, body=""),
        ],
        delivery_records=[record(1, transaction(occurredAt=None))],
    )
    for stage in ("publish", "load-raw", "deliver"):
        run(stage, "--data", tmp_path)
    assert sql_lake.refusals().count() == 4
    for command in (
        "redrive",
        "replay-errors",
        "expire-dead-letters",
        "compact bronze",
        "rebuild-gold",
        "refusals",
    ):
        run(*command.split())
    assert values(sql_lake.refusals(), "reason") == ["not_object"]
    assert "not_object" in capsys.readouterr().out
    run("unused-folders")
    unused_folders = capsys.readouterr().out.splitlines()
    assert unused_folders and all(
        local_path(folder).exists() and folder != sql_lake.bronze.location()
        for folder in unused_folders
    )


def test_privacy_commands(sql_lake, run, tmp_path, monkeypatch, capsys):
    events = [event(1), event(2, "t2", customerId="leaver")]
    requests = [{"erasureId": 1, "customerId": "leaver", "requestedAt": START}]
    write_tables(tmp_path, transaction_events=events, erasure_requests=requests)
    (tmp_path / "rules.json").write_text('{"$.eventId": "drop"}')
    monkeypatch.setenv(NEXT_SECRET_ENV_VAR, "next-test-key")
    run("import-events", "--data", tmp_path)
    run("erase", "--data", tmp_path)
    run("repair-leaks", "--rules", tmp_path / "rules.json")
    run("rotate-key")
    assert "silver: 1 rows deleted" in capsys.readouterr().out
    assert values(sql_lake.silver.read(), "transactionId", "eventId") == [("t1", None)]
    assert values(sql_lake.gold.read(SPEND), "accountId") == [
        digest("account-1", "next-test-key")
    ]


def test_streams_run_concurrently(sql_lake, run, tmp_path):
    write_tables(
        tmp_path,
        transaction_events=[event(1)],
        queue_messages=[],
        delivery_records=[],
        host_metrics=[],
    )
    run("stream", *STREAMS, "--data", tmp_path, "--drain")
    assert values(balances_table(sql_lake).read(), "accountId", "balanceCents") == [
        (digest("account-1"), 50000)
    ]


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["list-queries"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    main(
        [
            "query",
            "daily_volume_by_type",
            "--data",
            write_tables(tmp_path, transaction_events=[event(1)]),
        ]
    )
    assert "-1200" in capsys.readouterr().out


def test_docs_mention_every_command_stream_and_query():
    root = Path(__file__).parent.parent
    docs = "".join(
        (root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/queries.md")
    )
    assert [name for name in [*COMMANDS, *STREAMS, *QUERIES] if name not in docs] == []


def test_missing_hash_key_exits_with_error_message(monkeypatch, tmp_path, capsys):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(["ingest", "--lake", str(tmp_path), "--data", str(tmp_path)])
    assert f"set {SECRET_ENV_VAR}" in capsys.readouterr().err
