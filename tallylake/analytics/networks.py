"""Graph analytics over accounts linked by shared customers or by transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from tallylake.analytics.ledger import match_internal_transfers
from tallylake.functions.text import is_non_empty
from tallylake.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from tallylake.operators.skew import lookup
from tallylake.sources.scratch import materialize


def account_groups(events: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by shared customers. A group's id is its smallest account id."""
    valid_events = events.filter(is_non_empty("accountId") & is_non_empty("customerId"))
    links = materialize(valid_events.select("accountId", "customerId").distinct())
    # Linking a customer's accounts to one anchor account gives the same connectivity as all pairs, at linear cost.
    anchors = materialize(
        links.groupBy("customerId").agg(F.min("accountId").alias("anchor"))
    )
    edges = materialize(
        lookup(links, anchors, ["customerId"]).select("accountId", "anchor")
    )
    components = connected_components(edges.toDF("src", "dst")).withColumnRenamed(
        "node", "accountId"
    )
    accounts = materialize(
        edges.groupBy("accountId")
        .agg(count_if(col("anchor") == col("accountId")).alias("anchored"))
        .join(components, "accountId", "left")
        .withColumn("component", coalesce("component", "accountId"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("accountId").alias("groupId"),
        count("*").alias("accounts"),
        F.sum("anchored").alias("customers"),
    )
    return lookup(accounts, groups, ["component"]).select(
        "accountId", "groupId", "accounts", "customers"
    )


def compute_transfer_pagerank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank over matched internal transfers, weighted by amount in cents."""
    edges = _build_transfer_edges(transactions).withColumnRenamed(
        "transferCents", "weight"
    )
    return page_rank(edges, iterations, damping).select(
        col("node").alias("accountId"),
        "score",
        col("inWeight").alias("inCents"),
        col("outWeight").alias("outCents"),
    )


def find_reachable_accounts(
    transactions: DataFrame, source: str | None = None
) -> DataFrame:
    """Find the accounts reachable from ``source`` through time-ordered transfers, with their earliest arrival day.

    By default the source is the account that sent the most transfers.
    """
    edges = materialize(_build_transfer_edges(transactions).drop("transferCents"))
    if source is None:
        top_sender = edges.groupBy("src").count().orderBy(desc("count"), "src").first()
        source = top_sender["src"] if top_sender else ""
    return find_earliest_arrivals(edges, source).select(
        col("node").alias("accountId"),
        lit(source).alias("sourceAccountId"),
        "earliestDay",
    )


def _build_transfer_edges(transactions: DataFrame) -> DataFrame:
    return (
        match_internal_transfers(transactions)
        .filter(col("outcome") == "matched")
        .select(
            col("fromAccountId").alias("src"),
            col("toAccountId").alias("dst"),
            "transferCents",
            "day",
        )
    )
