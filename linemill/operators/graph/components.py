"""Connected components using randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.graph.core import (
    Graph,
    checkpoint_iteration,
    join_endpoint_labels,
    name_components,
)
from linemill.operators.skew import lookup_join
from linemill.plans.materialize import MaterializedFrame, materialize_with_stats


def connected_components(graph: Graph) -> DataFrame:
    """Return `(name, component, size)` for every node, treating edges as undirected."""
    labelled_nodes = lookup_join(
        graph.nodes.frame, component_labels(graph.edges), ["id"], "left"
    )
    return name_components(
        graph, labelled_nodes.select("id", F.coalesce("label", "id").alias("label"))
    )


def component_labels(edges: MaterializedFrame) -> MaterializedFrame:
    """Return `(id, label)` for every endpoint of the `(src, dst)` edges.

    A component's label is one of its node ids. Each iteration contracts every node into a randomly
    chosen neighbour, so the graph shrinks geometrically regardless of its diameter. The resulting
    mappings are then composed in reverse order.
    """
    mappings: list[MaterializedFrame] = []
    while edges.rows or not mappings:
        mappings.append(_select_min_hash_neighbours(edges.frame, seed=len(mappings)))
        contracted = join_endpoint_labels(edges.frame, mappings[-1]).select(
            F.least("src_label", "dst_label").alias("src"),
            F.greatest("src_label", "dst_label").alias("dst"),
        )
        edges = checkpoint_iteration(
            contracted.where(F.col("src") != F.col("dst")).distinct(), len(mappings)
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        label_lookup = labels.select(
            F.col("id").alias("label"), F.col("label").alias("onward")
        )
        joined = lookup_join(mapping.frame, label_lookup, ["label"], "left")
        labels = mapping.updated(
            joined.select("id", F.coalesce("onward", "label").alias("label"))
        )
    return labels


def _select_min_hash_neighbours(edges: DataFrame, seed: int) -> MaterializedFrame:
    """Return `(id, label)`, mapping each node to its minimum-hash neighbour, including itself."""
    endpoints = F.array("src", "dst")
    neighbours = edges.withColumn("id", F.explode(endpoints)).withColumn(
        "near", F.explode(endpoints)
    )
    min_hash_neighbour = F.min_by("near", F.xxhash64(F.lit(seed), "near"))
    return materialize_with_stats(
        neighbours.groupBy("id").agg(min_hash_neighbour.alias("label"))
    )
