"""Strongly connected components using forward and backward rank propagation."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import decimal_sum
from linemill.operators.graph.core import (
    Graph,
    checkpoint_iteration,
    join_endpoint_labels,
    name_components,
)
from linemill.operators.skew import FactTable, lookup_join
from linemill.plans.materialize import MaterializedFrame, materialize_with_stats

# A rank packs a tier into the high bits and the node id into the low bits. Lower ranks take
# priority, and higher-degree nodes get lower tiers.
_ID_BITS = 56
_MAX_TIER = 63
_TIERS_PER_DOUBLING = 3

_STEPS_PER_ITERATION = 2


def cycle_groups(graph: Graph) -> DataFrame:
    """Return `(name, component, size)` for strongly connected components of two or more nodes.

    Each node is labelled with the minimum rank among its ancestors (`above`) and among its
    descendants (`below`). If the two match, it belongs to the component of the node with that rank.
    Any remaining cycle can only contain nodes with identical labels, so all other edges are dropped
    and the search repeats on the remaining subgraph.
    """
    edges = graph.edges
    assignments = [graph.nodes.frame.select("id", F.col("id").alias("label")).limit(0)]
    while edges.rows:
        labels = _compute_reachability_labels(edges.frame)
        is_resolved = F.col("label.above") == F.col("label.below")
        assignments.append(labels.frame.where(is_resolved).select("id", "label.above"))
        remaining_edges = (
            join_endpoint_labels(edges.frame, labels)
            .where(F.col("src_label") == F.col("dst_label"))
            .where(F.col("src_label.above") != F.col("src_label.below"))
        )
        edges = materialize_with_stats(
            remaining_edges.select("src", "dst"), as_table=True
        )
    return name_components(graph, reduce(DataFrame.union, assignments)).where(
        F.col("size") > 1
    )


def _compute_reachability_labels(edges: DataFrame) -> MaterializedFrame:
    """Return `(id, label)` with the minimum ancestor (`above`) and descendant (`below`) ranks.

    Each node counts as its own ancestor and descendant.
    """
    both_directions = F.stack(
        F.lit(2), "src", F.lit(True), "dst", "dst", F.lit(False), "src"
    )
    links = edges.select(both_directions.alias("id", "downward", "to"))
    ranks = _compute_initial_ranks(links)
    ranked_links = lookup_join(
        links, ranks.select(F.col("id").alias("to")), ["to"], "left_semi"
    )
    min_ranks = _propagate_best_ranks(
        materialize_with_stats(ranked_links.select(links.columns)).frame, ranks
    )
    ancestor_rank = F.min(F.when(F.col("downward"), F.col("rank"))).alias("above")
    descendant_rank = F.min(F.when(~F.col("downward"), F.col("rank"))).alias("below")
    return materialize_with_stats(
        min_ranks.groupBy("id").agg(
            F.struct(ancestor_rank, descendant_rank).alias("label")
        )
    )


def _compute_initial_ranks(links: DataFrame) -> MaterializedFrame:
    """Return `(id, downward, rank)` for nodes with both incoming and outgoing edges.

    No other node can be on a cycle. Nodes with the highest product of in-degree and out-degree get
    the lowest ranks, because they are the most likely to belong to large components.
    """
    degree_product = F.count_if("downward") * F.count_if(~F.col("downward")).cast(
        "double"
    )
    tier = F.greatest(
        _MAX_TIER - F.floor(_TIERS_PER_DOUBLING * F.log2("paths")), F.lit(0)
    )
    rank = F.shiftleft(tier, _ID_BITS) + F.col("id")
    return materialize_with_stats(
        links.groupBy("id")
        .agg(degree_product.alias("paths"))
        .where(F.col("paths") > 0)
        .select(
            "id", F.explode(F.lit([True, False])).alias("downward"), rank.alias("rank")
        ),
        total=decimal_sum("rank"),
    )


def _propagate_best_ranks(links: DataFrame, ranks: MaterializedFrame) -> DataFrame:
    """Propagate the minimum rank along `(id, downward, to)` links until convergence."""
    min_rank = F.min("rank").alias("rank")
    rank_sum = decimal_sum("rank")
    # Each node also receives messages from itself and from the node whose id is in its current rank.
    # The latter is pointer jumping, which propagates a lower rank across a long path in one step.
    shortcut_sources = F.explode(
        F.array("id", F.col("rank").bitwiseAND(2**_ID_BITS - 1))
    )
    for iteration in count(1):
        previous_sum = ranks.figures["total"]
        shortcuts = ranks.frame.select(shortcut_sources, "downward", "id")
        all_links = FactTable(links.union(shortcuts), ["id", "downward"])
        for _ in range(_STEPS_PER_ITERATION):
            new_ranks = all_links.join(ranks).groupBy("to", "downward").agg(min_rank)
            ranks = ranks.updated(new_ranks.withColumnRenamed("to", "id"))
        ranks = checkpoint_iteration(ranks.frame, iteration, total=rank_sum)
        # Ranks never increase, so an unchanged sum means they have converged.
        if ranks.figures["total"] == previous_sum:
            return ranks.frame
