"""Erase customer data from every layer of the lake.

Transactions are deleted in full: if any stored copy references a requested customer, all copies are deleted
regardless of their content. Other customers' transactions on a shared account are retained.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    current_timestamp,
    explode,
    lit,
    when,
)

from tallylake.functions.hashing import HashKey
from tallylake.functions.json_values import collection_literal
from tallylake.functions.text import is_non_empty
from tallylake.operators.bronze import list_partition_days
from tallylake.operators.delivery import decode_records
from tallylake.operators.key_screen import KeyBloomFilter
from tallylake.operators.sizing import fits_broadcast, gather_partitions
from tallylake.operators.skew import lookup
from tallylake.operators.subjects import (
    extract_envelope_subject,
    subject_of_transaction,
)
from tallylake.plans.dashboard import clear_results
from tallylake.plans.refresh import refresh_gold
from tallylake.schemas import BIGINT, DAY_PARTITION_COLUMNS, STRING, TIMESTAMP, schema
from tallylake.session import cached, run_concurrently
from tallylake.sources.bronze import Bronze
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize, short_lived_scratch
from tallylake.sources.silver import Silver, collect_event_days
from tallylake.sources.table import Table
from tallylake.streaming.balances import balances_table
from tallylake.streaming.bursts import burst_debits_table, rebuild_bursts
from tallylake.streaming.first_write import first_writes_table
from tallylake.streaming.latest_state import (
    latest_states_table,
    rebuild_latest_state_totals,
)
from tallylake.streaming.settlements import settlement_matches_table

ERASURE_LOG_SCHEMA = schema(erasedAt=TIMESTAMP, layer=STRING, deletedRows=BIGINT)

# An erasure key identifies a transaction, or all of a customer's rows that have no transaction id.
_ERASURE_KEY_COLUMN = "erasureUnit"


@dataclass(frozen=True)
class ErasureResult:
    """``to_expire`` lists superseded folders of earlier runs, which hold erased rows until an operator removes them."""

    deleted_rows: dict[str, int]
    to_expire: list[str]


@dataclass(frozen=True)
class _Layer:
    """A table and the function that adds ``transactionId`` and ``customerId`` to its rows."""

    table: Table | Silver
    with_subject: Callable[[DataFrame], DataFrame]

    def is_stored(self) -> bool:
        return bool(
            self.table.parts()
            if isinstance(self.table, Silver)
            else self.table.location()
        )

    def read(self) -> DataFrame:
        return (
            self.table.read_located()
            if isinstance(self.table, Bronze)
            else self.table.read()
        )

    def with_unit(self, df: DataFrame, key: HashKey) -> DataFrame:
        customer_key = concat(lit("customer:"), key.digest("customerId"))
        erasure_key = when(
            is_non_empty("transactionId"), col("transactionId")
        ).otherwise(customer_key)
        return self.with_subject(df).withColumn(_ERASURE_KEY_COLUMN, erasure_key)


def get_erasure_log(lake: Lake) -> Table:
    """Return the audit table of deleted row counts per erasure and layer. It contains no customer identifiers."""
    return lake.table("audit/erasures", ERASURE_LOG_SCHEMA)


def erase_customers(requests_df: DataFrame, lake: Lake, key: HashKey) -> ErasureResult:
    """Delete the requested customers' rows and transactions, refresh the affected days in gold and log the counts.

    Layers with no matching rows are not rewritten. In bronze and silver, only the affected files and day partitions,
    respectively, are rewritten. Stored report results are truncated and stay empty until the reports run again.

    The erasure keys are persisted before anything is deleted. An interrupted run may already have deleted the only
    copy linking a transaction to its customer, and the next run must still finish erasing that transaction.
    """
    layers = {
        name: layer for name, layer in _get_layers(lake).items() if layer.is_stored()
    }
    pending_table = lake.table(
        "restricted/pending_erasures", schema(**{_ERASURE_KEY_COLUMN: STRING})
    )
    if layers:
        pending_table.insert_new(
            _find_erasure_keys(requests_df, list(layers.values()), key),
            [_ERASURE_KEY_COLUMN],
        )
    erasure_keys_df = pending_table.read()
    deleted_counts = dict.fromkeys(layers, 0)
    if not erasure_keys_df.isEmpty():
        with short_lived_scratch(lake.spark):
            bloom_filter = (
                None
                if fits_broadcast(erasure_keys_df)
                else KeyBloomFilter(erasure_keys_df, [_ERASURE_KEY_COLUMN])
            )
            purge_tasks = (
                partial(_purge_layer, layer, erasure_keys_df, bloom_filter, lake, key)
                for layer in layers.values()
            )
            deleted_counts = dict(
                zip(layers, run_concurrently(lake.spark, *purge_tasks))
            )
        lake.sync_catalog(lake.bronze.days())
        refresh_gold(lake)
        rebuild_latest_state_totals(lake)
        rebuild_bursts(lake)
        clear_results(lake)
        pending_table.rewrite(lambda df: df.limit(0))
    _log_deleted_counts(deleted_counts, lake)
    return ErasureResult(
        deleted_counts,
        [
            folder
            for folder in lake.superseded()
            if not lake.files.remove_if_own(folder)
        ],
    )


def _get_layers(lake: Lake) -> dict[str, _Layer]:
    def make_subject_extractor(column: str) -> Callable[[DataFrame], DataFrame]:
        return partial(subject_of_transaction, text=column)

    def with_null_customer_id(df: DataFrame) -> DataFrame:
        return df.withColumn("customerId", lit(None).cast("string"))

    return {
        "rejected_payloads": _Layer(
            lake.rejected_payloads, make_subject_extractor("body")
        ),
        "messages": _Layer(lake.messages, make_subject_extractor("Message")),
        "raw": _Layer(lake.raw.log, make_subject_extractor("item")),
        "dead_letters": _Layer(
            lake.dead_letters, lambda df: extract_envelope_subject(df, "body")
        ),
        "errors": _Layer(
            lake.errors,
            lambda df: extract_envelope_subject(decode_records(df), "decodedText"),
        ),
        "bronze": _Layer(lake.bronze, make_subject_extractor("line")),
        "quarantined_lines": _Layer(
            lake.quarantined_lines, make_subject_extractor("line")
        ),
        "imported_identifiers": _Layer(lake.imported_identifiers, lambda df: df),
        "silver": _Layer(lake.silver, lambda df: df),
        "account_balances": _Layer(balances_table(lake).log, with_null_customer_id),
        "burst_debits": _Layer(burst_debits_table(lake), with_null_customer_id),
        "first_writes": _Layer(first_writes_table(lake), with_null_customer_id),
        "latest_states": _Layer(latest_states_table(lake).log, with_null_customer_id),
        "settlement_matches": _Layer(
            settlement_matches_table(lake).log, with_null_customer_id
        ),
    }


def _find_erasure_keys(
    requests_df: DataFrame, layers: list[_Layer], key: HashKey
) -> DataFrame:
    """Return the erasure keys that any layer links to a requested customer, by plaintext id or by pseudonym."""
    customer_ids = explode(array("customerId", key.digest("customerId"))).alias(
        "customerId"
    )
    customers_df = materialize(
        requests_df.filter(is_non_empty("customerId")).select(customer_ids).distinct()
    )
    layer_dfs = (
        layer.with_unit(layer.read(), key).select("customerId", _ERASURE_KEY_COLUMN)
        for layer in layers
    )
    return (
        lookup(
            reduce(DataFrame.union, layer_dfs),
            customers_df,
            ["customerId"],
            "left_semi",
        )
        .select(_ERASURE_KEY_COLUMN)
        .distinct()
    )


def _purge_layer(
    layer: _Layer,
    units: DataFrame,
    screen: KeyBloomFilter | None,
    lake: Lake,
    key: HashKey,
) -> int:
    """Delete the layer's rows that match the erasure keys in ``units``, and return the number of deleted rows.

    If the keys are too large to broadcast, ``screen`` is their Bloom filter, and only rows that pass it are shuffled.
    """

    def join_erasure_keys(df: DataFrame, how: str) -> DataFrame:
        keyed_df = layer.with_unit(df, key).select(*df.columns, _ERASURE_KEY_COLUMN)
        if screen is None:
            return keyed_df.join(broadcast(units), _ERASURE_KEY_COLUMN, how).drop(
                _ERASURE_KEY_COLUMN
            )
        candidates_df, unmatched_df = screen.split(keyed_df)
        joined_df = lookup(
            materialize(candidates_df), units, [_ERASURE_KEY_COLUMN], how
        )
        if how == "left_semi":
            return joined_df.drop(_ERASURE_KEY_COLUMN)
        false_positives_df = (
            gather_partitions(joined_df, DAY_PARTITION_COLUMNS)
            if layer.table is lake.silver
            else joined_df
        )
        return unmatched_df.unionByName(false_positives_df).drop(_ERASURE_KEY_COLUMN)

    def drop_matching_rows(df: DataFrame) -> DataFrame:
        return join_erasure_keys(df, "left_anti")

    with cached(join_erasure_keys(layer.read(), "left_semi")) as matched_df:
        deleted_count = matched_df.count()
        if deleted_count and layer.table is lake.bronze:
            lake.bronze.delete_lines(matched_df)
        elif deleted_count and layer.table is lake.silver:
            event_days = collect_event_days(matched_df)
            partition_days = list_partition_days(matched_df)
            lake.silver.rewrite(
                drop_matching_rows,
                regroup=False,
                changed_days=event_days,
                folders=partition_days,
            )
        elif deleted_count:
            layer.table.rewrite(drop_matching_rows)
    return deleted_count


def _log_deleted_counts(deleted_counts: dict[str, int], lake: Lake) -> None:
    counts = explode(collection_literal(deleted_counts, "map<string,bigint>")).alias(
        "layer", "deletedRows"
    )
    entries_df = lake.spark.range(1, numPartitions=1).select(
        current_timestamp().alias("erasedAt"), counts
    )
    get_erasure_log(lake).append(entries_df)
