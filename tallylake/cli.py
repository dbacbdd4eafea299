"""Run the lake's batch jobs, streams and predefined queries from a shell or a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tallylake.functions.hashing import HashKey
from tallylake.operators.bronze import ExtraField, filter_partitioned_lines
from tallylake.plans import (
    bronze_repair,
    dashboard,
    dead_letters,
    delivery,
    end_to_end,
    erasure,
    event_import,
    key_rotation,
    leak_repair,
    publish,
    raw_store,
    refresh,
    schema_evolution,
)
from tallylake.queries.index import QUERIES
from tallylake.queries.shared import NEXT_SECRET_SETTING, SECRET_SETTING
from tallylake.rules import DEFAULT_RULES, FieldRules
from tallylake.session import build_session
from tallylake.sources.inputs import read_for_parsing, read_input, stream_input
from tallylake.sources.lake import Lake
from tallylake.sources.line_files import (
    read_archive,
    read_line_files,
    read_files_by_key,
    stream_line_files,
    write_archive,
)
from tallylake.sources.synthetic import generate_payloads
from tallylake.streaming import (
    balances,
    bursts,
    first_write,
    ingest,
    latest_state,
    monitoring,
    settlements,
)
from tallylake.streaming.runner import wait_for

# Keys come from the environment, because arguments show up in process lists and scheduler logs.
SECRET_ENV_VAR = "TALLYLAKE_SECRET"
NEXT_SECRET_ENV_VAR = "TALLYLAKE_NEXT_SECRET"

# Maps each stream name to its start function, source table and required settings.
STREAMS = {
    "raw-subscriber": (ingest.start_raw_subscriber, "queue_messages", ()),
    "bronze-subscriber": (
        ingest.start_bronze_subscriber,
        "queue_messages",
        ("rules", "key"),
    ),
    "bronze-delivery": (
        ingest.start_bronze_delivery,
        "delivery_records",
        ("rules", "key"),
    ),
    "delivery-health": (
        monitoring.start_delivery_health,
        "delivery_records",
        ("rules",),
    ),
    "idle-alarms": (monitoring.start_low_metric_alarms, "host_metrics", ()),
    "first-writes": (first_write.start_first_writes, "transaction_events", ("key",)),
    "latest-state": (latest_state.start_latest_state_volume, "transaction_events", ()),
    "settlements": (settlements.start_settlement_matching, "transaction_events", ()),
    "balances": (balances.start_account_balances, "transaction_events", ("key",)),
    "spending-bursts": (bursts.start_spending_bursts, "transaction_events", ()),
}

ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--database": {
        "default": "tallylake",
        "help": "catalog database of the SQL tables (default: %(default)s)",
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, each named <table>.parquet",
    },
    "--rules": {"help": "JSON file of field rules (default: the standard policy)"},
    "--topic": {
        "default": end_to_end.DEFAULT_TOPIC,
        "help": "topic named in the envelopes (default: %(default)s)",
    },
    "--files": {
        "help": "read bronze from the events/ tree in this folder instead of from the lake"
    },
    "--archive": {"help": "read bronze from this archive instead of from the lake"},
    "--queries": {
        "help": "folder of <name>.sql files (default: the three gold reports)"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--drain": {"action": "store_true", "help": "work off what is there and stop"},
    "--count": {
        "type": int,
        "default": 100,
        "help": "number of transactions (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "another seed gives other transactions",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "latest event date (default: today)",
    },
    "folder": {"help": "new folder to write to"},
    "layer": {"choices": ["bronze", "silver"]},
    "days": {"nargs": "+", "metavar": "YYYY-MM-DD"},
    "columns": {
        "nargs": "+",
        "metavar": "NAME:PATH:TYPE",
        "help": "for example deviceKind:device.kind:string",
    },
    "streams": {
        "nargs": "+",
        "choices": list(STREAMS),
        "metavar": "STREAM",
        "help": ", ".join(STREAMS),
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "a name from 'list-queries'",
    },
    "statement": {"help": "SQL over the lake's tables"},
}


class CommandContext:
    """Lazily initialised settings and inputs for a command."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake, self.options.database)

    @cached_property
    def rules(self) -> FieldRules:
        path = self.options.rules
        return (
            FieldRules.from_json(Path(path).read_text(encoding="utf-8"))
            if path
            else DEFAULT_RULES
        )

    @cached_property
    def key(self) -> HashKey:
        return _load_key_from_env(SECRET_ENV_VAR)

    def lines(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read date-partitioned bronze lines from the configured source. May include partitions outside ``days``."""
        if self.options.files:
            return filter_partitioned_lines(
                read_line_files(self.spark, self.options.files, days)
            )
        if self.options.archive:
            return read_archive(self.spark, self.options.archive)
        return self.lake.bronze.read_numbered(days)

    def open_files(self, files: DataFrame) -> DataFrame:
        """Read date-partitioned lines from the files listed in the ``objectKey`` column. May include other files."""
        if self.options.files:
            return filter_partitioned_lines(
                read_files_by_key(self.options.files, files)
            )
        return (
            self.lines() if self.options.archive else self.lake.bronze.read_named(files)
        )

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.options.data, name)

    def texts(self, name: str) -> DataFrame:
        return read_for_parsing(self.spark, self.options.data, name)


Command = Callable[[CommandContext], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}

_LAKE_ARGS = ("--lake", "--database")
_BRONZE_ARGS = ("--files", "--archive")


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a command. Its docstring becomes the help text, and any DataFrame it returns is shown or written."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("generate", "--data", "--count", "--seed", "--as-of")
def _generate(run: CommandContext) -> None:
    """Write synthetic transactions to a new webhook_payloads table, for demos and load tests."""
    payloads = generate_payloads(
        run.spark, run.options.count, run.options.as_of, run.options.seed
    )
    payloads.write.parquet(f"{run.options.data}/webhook_payloads.parquet")


@command("ingest", *_LAKE_ARGS, "--data", "--rules", "--topic")
def _ingest(run: CommandContext) -> None:
    """Ingest webhook payloads into the message table, the raw store, bronze, silver and gold."""
    rules, key = run.rules, run.key
    end_to_end.ingest_payloads(
        run.texts("webhook_payloads"), run.lake, rules, key, run.options.topic
    )


@command("import-events", *_LAKE_ARGS, "--data", "--rules")
def _import_events(run: CommandContext) -> None:
    """Load a typed table of historical events into every layer."""
    rules, key = run.rules, run.key
    event_import.import_events(run.table("transaction_events"), run.lake, rules, key)


@command("publish", *_LAKE_ARGS, "--data", "--topic")
def _publish(run: CommandContext) -> None:
    """Validate webhook payloads and append the valid ones to the message table."""
    publish.publish_payloads(run.texts("webhook_payloads"), run.lake, run.options.topic)


@command("load-raw", *_LAKE_ARGS, "--data")
def _load_raw(run: CommandContext) -> None:
    """Upsert queued messages into the raw store, where the last write wins."""
    raw_store.load_raw_store(run.texts("queue_messages"), run.lake)


@command("deliver", *_LAKE_ARGS, "--data", "--rules")
def _deliver(run: CommandContext) -> None:
    """Pseudonymise delivery records into bronze and quarantine the failures."""
    rules, key = run.rules, run.key
    delivery.deliver_records(run.texts("delivery_records"), run.lake, rules, key)


@command("refresh", *_LAKE_ARGS, "--data", *_BRONZE_ARGS)
def _refresh(run: CommandContext) -> None:
    """Merge the bronze files listed in file notifications into silver and refresh gold."""
    refresh.refresh_silver(run.table("file_notifications"), run.lake, run.open_files)
    refresh.refresh_gold(run.lake)


@command("rebuild-gold", *_LAKE_ARGS)
def _rebuild_gold(run: CommandContext) -> None:
    """Fully rebuild the three gold tables from silver."""
    refresh.rebuild_gold(run.lake)


@command("reports", *_LAKE_ARGS, "--queries")
def _reports(run: CommandContext) -> None:
    """Register and run the saved queries, and store their results under results/."""
    folder = run.options.queries
    dashboard.run_reports(
        run.lake,
        dashboard.load_saved_queries(folder) if folder else dashboard.GOLD_REPORTS,
    )


@command("stream", "streams", *_LAKE_ARGS, "--data", "--rules", "--drain")
def _stream(run: CommandContext) -> None:
    """Run one or more streaming queries over the input tables. Each fails and resumes independently."""
    stream_specs = [STREAMS[name] for name in run.options.streams]
    settings = [
        [getattr(run, name) for name in setting_names]
        for _, _, setting_names in stream_specs
    ]
    queries = [
        start(
            stream_input(run.spark, run.options.data, table),
            run.lake,
            *values,
            drain=run.options.drain,
        )
        for (start, table, _), values in zip(stream_specs, settings)
    ]
    wait_for(*queries)


@command("follow-bronze", *_LAKE_ARGS, "--files", "--drain")
def _follow_bronze(run: CommandContext) -> None:
    """Merge new bronze files into silver as they arrive and refresh gold."""
    lines = (
        filter_partitioned_lines(stream_line_files(run.spark, run.options.files))
        if run.options.files
        else None
    )
    wait_for(ingest.start_silver_and_gold(run.lake, lines, run.options.drain))


@command("follow-notices", *_LAKE_ARGS, "--data", *_BRONZE_ARGS, "--drain")
def _follow_notices(run: CommandContext) -> None:
    """Merge bronze files into silver as notifications arrive and refresh gold, without listing all of bronze."""
    notifications = stream_input(run.spark, run.options.data, "file_notifications")
    wait_for(
        ingest.start_notified_refresh(
            notifications, run.lake, run.open_files, run.options.drain
        )
    )


@command("backfill", *_LAKE_ARGS, "--data", *_BRONZE_ARGS)
def _backfill(run: CommandContext) -> None:
    """Backfill the transactions whose file notification was lost."""
    refresh.backfill_silver(run.table("file_notifications"), run.lines(), run.lake)
    refresh.refresh_gold(run.lake)


@command("replay-days", "days", *_LAKE_ARGS, *_BRONZE_ARGS)
def _replay_days(run: CommandContext) -> None:
    """Replay entire bronze day partitions into silver."""
    refresh.replay_days(run.lines(run.options.days), run.lake, run.options.days)
    refresh.refresh_gold(run.lake)


@command("replay-errors", *_LAKE_ARGS, "--rules", "--output")
def _replay_errors(run: CommandContext) -> DataFrame:
    """Replay quarantined records into bronze where the settlement time provides a fallback date."""
    return delivery.replay_errors(run.lake, run.rules, run.key)


@command("redrive", *_LAKE_ARGS, "--output")
def _redrive(run: CommandContext) -> DataFrame:
    """Redrive dead letters that only lack a valid envelope into the raw store."""
    return raw_store.redrive_dead_letters(run.lake)


@command("expire-dead-letters", *_LAKE_ARGS)
def _expire_dead_letters(run: CommandContext) -> None:
    """Remove the dead letters that are older than 14 days."""
    dead_letters.expire_dead_letters(run.lake, current_timestamp())


@command("follow-dead-letters", *_LAKE_ARGS, "--data", "--drain")
def _follow_dead_letters(run: CommandContext) -> None:
    """Store dead letters from both queues with a 14-day retention period, relative to the latest message."""
    queues = (
        stream_input(run.spark, run.options.data, queue)
        for queue in ("queue_messages", "file_notifications")
    )
    wait_for(ingest.start_dead_letter_expiry(*queues, run.lake, run.options.drain))


@command("refile", *_LAKE_ARGS, "--output")
def _refile(run: CommandContext) -> DataFrame:
    """Move misfiled bronze lines to the partition for their event date."""
    return bronze_repair.relocate_misfiled_lines(run.lake)


@command("recover-from-raw", *_LAKE_ARGS, "--rules", "--output")
def _recover_from_raw(run: CommandContext) -> DataFrame:
    """Restore transactions missing in bronze from the raw store and propagate them to gold."""
    return bronze_repair.recover_from_raw(run.lake, run.rules, run.key)


@command("compact", "layer", *_LAKE_ARGS)
def _compact(run: CommandContext) -> None:
    """Compact the small files in each day partition of a layer."""
    getattr(run.lake, run.options.layer).compact()
    run.lake.sync_catalog()


@command("archive", "folder", *_LAKE_ARGS, *_BRONZE_ARGS)
def _archive(run: CommandContext) -> None:
    """Archive bronze into a few files, preserving the write order of its lines."""
    write_archive(run.lines(), run.options.folder)


@command("add-columns", "columns", *_LAKE_ARGS, *_BRONZE_ARGS)
def _add_columns(run: CommandContext) -> None:
    """Promote bronze-only fields to silver columns."""
    fields = [ExtraField.parse(spec) for spec in run.options.columns]
    schema_evolution.add_silver_columns(run.lake, run.lines(), fields)


@command("erase", *_LAKE_ARGS, "--data")
def _erase(run: CommandContext) -> None:
    """Erase the requested customers from every layer, and list the old folders that must still be removed."""
    result = erasure.erase_customers(run.table("erasure_requests"), run.lake, run.key)
    print(
        *(
            f"{layer}: {count} rows deleted"
            for layer, count in result.deleted_rows.items()
        ),
        sep="\n",
    )
    print(*result.to_expire, sep="\n")


@command("rotate-key", *_LAKE_ARGS)
def _rotate_key(run: CommandContext) -> None:
    """Rotate the hashing key for silver, gold and bronze from TALLYLAKE_SECRET to TALLYLAKE_NEXT_SECRET."""
    keys = run.key, _load_key_from_env(NEXT_SECRET_ENV_VAR)
    key_rotation.rotate_key(
        run.lake, key_rotation.read_plaintext_identifiers(run.lake), *keys
    )


@command("repair-leaks", *_LAKE_ARGS, "--rules")
def _repair_leaks(run: CommandContext) -> None:
    """Reapply the field rules to stored bronze and silver data, dropping or hashing leaked values."""
    leak_repair.repair_leaks(run.lake, run.rules, run.key)


@command("refusals", *_LAKE_ARGS, "--output")
def _refusals(run: CommandContext) -> DataFrame:
    """Count the rejected records by stage and reason."""
    return (
        run.lake.refusals()
        .groupBy("stage", "reason")
        .count()
        .orderBy("stage", "reason")
    )


@command("unused-folders", *_LAKE_ARGS)
def _unused_folders(run: CommandContext) -> None:
    """List the folders of superseded table versions, which can be removed while no job is running."""
    print(*run.lake.superseded(), sep="\n")


@command("sql", "statement", *_LAKE_ARGS, "--output")
def _sql(run: CommandContext) -> DataFrame:
    """Run SQL over the lake's bronze, silver and gold tables."""
    run.lake.sync_catalog(run.lake.bronze.days())
    run.spark.catalog.setCurrentDatabase(run.options.database)
    return run.spark.sql(run.options.statement)


@command("query", "query", "--data", "--output")
def _query(run: CommandContext) -> DataFrame:
    """Run a predefined query over the input tables, using the sample key if none is set in the environment."""
    for setting, env_var in (
        (SECRET_SETTING, SECRET_ENV_VAR),
        (NEXT_SECRET_SETTING, NEXT_SECRET_ENV_VAR),
    ):
        if env_var in os.environ:
            run.spark.conf.set(setting, os.environ[env_var])
    return QUERIES[run.options.query](run.spark, run.options.data)


@command("list-queries")
def _list_queries(_: CommandContext) -> None:
    """List the predefined queries and their descriptions."""
    print(
        *(f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()),
        sep="\n",
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    handler, _ = COMMANDS[options.command]
    try:
        result = handler(CommandContext(options))
    except ValueError as error:
        parser.exit(2, f"tallylake {options.command}: {error}\n")
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=70)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _load_key_from_env(env_var: str) -> HashKey:
    if not os.environ.get(env_var):
        raise ValueError(f"set {env_var} to the hashing key")
    return HashKey(os.environ[env_var])
