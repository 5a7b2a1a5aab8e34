"""PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.graph.core import Graph
from linemill.operators.skew import FactTable, lookup_join
from linemill.plans.materialize import materialize_with_stats


def page_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return `(name, rank)` with ranks summing to 1. Dangling nodes distribute their rank uniformly.

    A node's rank is its `inflow` from incoming edges plus a base rank: an equal share of the
    teleport and dangling-node mass. The base rank is a scalar derived from a metric collected while
    each iteration is materialised.
    """
    num_nodes = max(1, graph.nodes.rows)
    inflow = F.col("inflow")
    edge_weight = damping / F.col("degree")
    zero = F.lit(0)
    sum_aggs = [F.sum("degree").alias("degree"), F.sum(inflow).alias("inflow")]
    total_inflow = F.coalesce(F.sum(inflow), zero)

    nodes = graph.nodes.frame.select(
        "id", zero.alias("degree"), F.lit(0.0).alias("inflow")
    )
    sources = graph.edges.frame.select("src", F.lit(1), zero)
    state = initial_state = materialize_with_stats(
        nodes.union(sources).groupBy("id").agg(*sum_aggs)
    )
    base_rank = 1 / num_nodes
    with FactTable(graph.edges.frame.withColumnRenamed("src", "id"), ["id"]) as edges:
        for _ in range(iterations):
            contributions = edges.join(state).select(
                "dst", zero, (inflow + base_rank) * edge_weight
            )
            next_state = (
                initial_state.frame.union(contributions).groupBy("id").agg(*sum_aggs)
            )
            state = materialize_with_stats(next_state, flowed=total_inflow)
            base_rank = (1 - state.figures["flowed"]) / num_nodes
    with_names = lookup_join(state.frame, graph.nodes, ["id"])
    return with_names.select("name", (inflow + base_rank).alias("rank"))
