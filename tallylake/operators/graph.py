"""Iterative graph algorithms implemented as joins and aggregations over edges with ``src`` and ``dst`` columns.

State is checkpointed to shared scratch storage every few hops. This truncates the lineage, so plans stay short and
losing an executor only requires recomputing the hops since the last checkpoint.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallylake.operators.skew import SALT_COLUMN, KeySalter, lookup
from tallylake.sources.scratch import Snapshot, materialize

HOPS_PER_SNAPSHOT = 5

_ID_ORDERED_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with its ``component``, identified by one of the component's nodes.

    Each step contracts every node into the minimum node of its neighbourhood and keeps only the edges between
    distinct contracted nodes. With a new pseudo-random ordering per step the graph shrinks by a constant factor, so
    even a long chain takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The first steps order by id, which immediately collapses the common case of a star centred on
    its smallest id.
    """
    remaining_edges = Snapshot(_to_undirected(edges))
    mappings = []
    while not remaining_edges.rows.isEmpty():
        mapping = materialize(
            _find_min_neighbours(remaining_edges.rows, step=len(mappings))
        )
        contracted = remaining_edges.rows
        for endpoint in ("src", "dst"):
            contracted = lookup(
                contracted,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                like=remaining_edges.rows,
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        previous_edges = remaining_edges
        remaining_edges = Snapshot(_to_undirected(contracted))
        previous_edges.release()
        mappings.append(mapping)

    labels = (
        mappings.pop() if mappings else remaining_edges.rows.toDF("node", "component")
    )
    while mappings:
        joined = lookup(
            mappings.pop(), labels.toDF("component", "final"), ["component"]
        )
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` and total ``inWeight`` and ``outWeight`` per ``node``. Edges need a ``weight``.

    Scores sum to 1, so any rank that an iteration does not propagate along edges (the undamped part and the scores
    of dangling nodes) is redistributed uniformly as a teleport term. A score is therefore the sum of all teleport
    terms, each propagated one hop per subsequent iteration. Propagation is linear, so the hops are computed for a
    unit value without waiting for per-iteration totals, and scaled by the teleport terms at the end.
    """
    edges = materialize(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    zero = lit(0)
    nodes = materialize(
        edges.select(
            col("dst").alias("node"),
            col("weight").alias("inWeight"),
            zero.alias("outWeight"),
        )
        .union(edges.select("src", zero, "weight"))
        .groupBy("node")
        .agg(F.sum("inWeight").alias("inWeight"), F.sum("outWeight").alias("outWeight"))
    )
    transitions = lookup(
        edges, nodes.select(col("node").alias("src"), "outWeight"), ["src"]
    ).select("src", "dst", (damping * col("weight") / col("outWeight")).alias("share"))
    flows = _propagate_unit_flows(nodes, transitions, iterations)
    flow_by_hop = dict(flows.groupBy("hop").agg(F.sum("flow")).collect())
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_rank = sum(
            term * flow_by_hop.get(hop, 0)
            for hop, term in enumerate(teleport_terms, start=1)
        )
        teleport_terms.insert(0, (1 - propagated_rank) / flow_by_hop.get(0, 1))
    score = F.sum(col("flow") * get(lit(teleport_terms), col("hop")))
    return nodes.join(flows.groupBy("node").agg(score.alias("score")), "node")


def find_earliest_arrivals(edges: DataFrame, source: str) -> DataFrame:
    """Return the earliest arrival day at every other ``node`` reachable from ``source`` with non-decreasing ``day``.

    The frontier holds only the nodes whose arrival day improved on the last hop. The search ends when it is empty.
    """
    edges = edges.filter(col("dst") != source)
    join_out_edges = _build_edge_joiner(edges)

    def aggregate_arrivals(traversed_edges: DataFrame) -> DataFrame:
        return traversed_edges.groupBy(col("dst").alias("node")).agg(
            F.min("day").alias("earliestDay")
        )

    def expand_frontier(nodes: DataFrame) -> DataFrame:
        return aggregate_arrivals(
            join_out_edges(nodes).filter(col("day") >= col("earliestDay"))
        )

    state = Snapshot(
        aggregate_arrivals(edges.filter(col("src") == source)).withColumn(
            "hop", lit(HOPS_PER_SNAPSHOT)
        )
    )
    while not (
        frontier := state.rows.filter(col("hop") == HOPS_PER_SNAPSHOT)
    ).isEmpty():
        candidates = _iterate_hops(
            expand_frontier, frontier, range(1, HOPS_PER_SNAPSHOT + 1)
        )
        earliest_arrival = F.min(struct("earliestDay", "hop")).alias("best")
        merged = (
            state.rows.withColumn("hop", lit(0))
            .union(candidates)
            .groupBy("node")
            .agg(earliest_arrival)
        )
        previous_state = state
        state = Snapshot(merged.select("node", "best.*"))
        previous_state.release()
    return state.rows.drop("hop")


def _propagate_unit_flows(
    nodes: DataFrame, transitions: DataFrame, num_hops: int
) -> DataFrame:
    """Return the ``flow`` at each ``node`` after each ``hop``, starting with a flow of 1 per node at hop 0."""
    join_out_edges = _build_edge_joiner(materialize(transitions))

    def propagate(flows: DataFrame) -> DataFrame:
        inflow = F.sum(col("flow") * col("share")).alias("flow")
        return join_out_edges(flows).groupBy(col("dst").alias("node")).agg(inflow)

    batches = [nodes.select("node", lit(1.0).alias("flow"), lit(0).alias("hop"))]
    for last_hop in range(0, num_hops, HOPS_PER_SNAPSHOT):
        hop_numbers = range(
            last_hop + 1, min(last_hop + HOPS_PER_SNAPSHOT, num_hops) + 1
        )
        batches.append(
            materialize(
                _iterate_hops(
                    propagate, batches[-1].filter(col("hop") == last_hop), hop_numbers
                )
            )
        )
    return reduce(DataFrame.union, batches)


def _iterate_hops(
    hop_fn: Callable[[DataFrame], DataFrame], nodes: DataFrame, hop_numbers: range
) -> DataFrame:
    """Apply ``hop_fn`` repeatedly and union the results, tagging each with its ``hop`` number."""
    results = []
    for hop_number in hop_numbers:
        # The next join infers this filter. Making it explicit gives both uses of a hop the same plan, for shuffle reuse.
        nodes = hop_fn(nodes).filter(col("node").isNotNull())
        results.append(nodes.withColumn("hop", lit(hop_number)))
    return reduce(DataFrame.union, results)


def _build_edge_joiner(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame with one row per ``node`` to its materialized outgoing edges.

    Edges of high-degree nodes are salted across tasks, and all hops between two snapshots reuse one edge shuffle.
    """
    salter = KeySalter(edges, ["src"])
    salted_edges = salter.scatter(edges)
    return lambda nodes: salted_edges.join(
        salter.replicate(nodes.withColumnRenamed("node", "src")), ["src", SALT_COLUMN]
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = lit(0) if step < _ID_ORDERED_STEPS else xxhash64(lit(step), node_col)
        return struct(rank.alias("rank"), col(node_col).alias("id"))

    return (
        edges.select(
            explode(array("src", "dst")).alias("node"),
            least(sort_key("src"), sort_key("dst")).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["id"].alias("component"))
    )
