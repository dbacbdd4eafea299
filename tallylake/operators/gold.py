"""The three daily gold aggregate tables and the ranked reports built on them.

"Spend" is a signed sum over all statuses and currencies, so credits offset debits and it equals the net flow.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    expr,
    grouping,
    row_number,
    when,
)

REPORT_ROW_LIMIT = 1000

# Net is not derived as credits minus debits: if all amounts in a group are null, both are 0 but the net is null.
MEASURES = {
    "txCount": "count(*)",
    "totalCents": "sum(amountCents)",
    "creditCents": "sum(greatest(amountCents, 0))",
    "debitCents": "-sum(least(amountCents, 0))",
    "netCents": "sum(amountCents)",
}


@dataclass(frozen=True)
class GoldTable:
    """A gold table with one row per ``key`` and day. Its report ranks each day's rows by ``ranked_by``."""

    name: str
    key: str
    measures: tuple[str, ...]
    ranked_by: str

    @property
    def columns(self) -> list[str]:
        return [self.key, "day", *self.measures]


SPEND = GoldTable(
    "daily_spend_by_account", "accountId", ("totalCents", "txCount"), "totalCents"
)
VOLUME = GoldTable(
    "daily_volume_by_type", "transactionType", ("txCount", "totalCents"), "txCount"
)
NET_FLOW = GoldTable(
    "daily_net_flow_by_account",
    "accountId",
    ("creditCents", "debitCents", "netCents"),
    "netCents",
)
GOLD_TABLES = (SPEND, VOLUME, NET_FLOW)


def measures(*names: str) -> list[Column]:
    return [expr(MEASURES[name]).alias(name) for name in names]


def aggregate(transactions: DataFrame, table: GoldTable) -> DataFrame:
    """Aggregate transactions into one gold table. ``day`` must be the event date; null keys form their own group."""
    return transactions.groupBy(table.key, "day").agg(*measures(*table.measures))


def aggregate_all(transactions: DataFrame) -> DataFrame:
    """Compute all gold tables with one scan and one shuffle, tagging each row with its ``goldTable``."""
    keys = list(dict.fromkeys(table.key for table in GOLD_TABLES))
    table_names = array(
        *(when(grouping(table.key) == 0, table.name) for table in GOLD_TABLES)
    )

    def measure_if_declared(measure: str) -> Column:
        declaring_tables = [
            table.name for table in GOLD_TABLES if measure in table.measures
        ]
        return when(col("goldTable").isin(declaring_tables), col(measure)).alias(
            measure
        )

    return (
        transactions.select(*keys, "day", "amountCents")
        .groupingSets([[key, "day"] for key in keys], *keys, "day")
        .agg(table_names.alias("tables"), *measures(*MEASURES))
        .withColumn("goldTable", explode("tables"))
        .filter(col("goldTable").isNotNull())
        .select(*keys, "day", *map(measure_if_declared, MEASURES), "goldTable")
    )


def get_top_rows(
    gold_df: DataFrame, table: GoldTable, count: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the top ``count`` rows overall, by descending day and ranking measure, numbered by ``position``.

    Each task keeps only its local top rows for the limit, so the unpartitioned window sees at most ``count`` rows.
    """
    sort_order = [
        desc_nulls_last("day"),
        desc_nulls_last(table.ranked_by),
        asc_nulls_last(table.key),
    ]
    position = row_number().over(Window.orderBy(*sort_order))
    return (
        gold_df.orderBy(*sort_order)
        .limit(count)
        .select(position.alias("position"), *table.columns)
    )
