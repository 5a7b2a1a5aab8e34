"""Materialised graph representation and helpers shared by the graph algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.skew import lookup_join
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)

_TABLE_WRITE_INTERVAL = 5


@dataclass(frozen=True)
class Graph:
    """A directed graph of `(id, name)` nodes and `(src, dst)` edges, with no self-loops or duplicates."""

    nodes: MaterializedFrame
    edges: MaterializedFrame


def build_graph(node_names: DataFrame, named_edges: DataFrame) -> Graph:
    """Build a graph from a single column of node names and distinct `(from, to)` name pairs.

    Self-loops and edges with an unknown endpoint are dropped.
    """
    # Ids assigned in hash order act as random priorities, so long paths converge in few iterations.
    hash_ordered = (
        node_names.toDF("name")
        .distinct()
        .sortWithinPartitions(F.xxhash64("name"), "name")
    )
    nodes = materialize_with_stats(
        hash_ordered.select(F.monotonically_increasing_id().alias("id"), "name")
    )
    name_to_id = nodes.select(F.col("name").alias("id"), F.col("id").alias("label"))
    edges = join_endpoint_labels(
        named_edges.toDF("src", "dst").where(F.col("src") != F.col("dst")), name_to_id
    )
    return Graph(
        nodes,
        materialize_with_stats(
            edges.select("src_label", "dst_label").toDF("src", "dst")
        ),
    )


def join_endpoint_labels(edges: DataFrame, labels: MaterializedFrame) -> DataFrame:
    """Add `src_label` and `dst_label` from `(id, label)`, dropping edges with an unlabelled endpoint."""
    labelled = edges
    for endpoint in ("dst", "src"):
        lookup = labels.select(
            F.col("id").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        labelled = lookup_join(labelled, lookup, [endpoint], skewed_like=edges)
    return labelled


def name_components(graph: Graph, labels: DataFrame) -> DataFrame:
    """Convert `(id, label)` to `(name, component, size)`, where `component` is the minimum node name."""
    members = materialize(
        lookup_join(labels, graph.nodes, ["id"], skewed_like=graph.nodes.frame)
    )
    components = members.groupBy("label").agg(
        F.min("name").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["label"]).select(
        "name", "component", "size"
    )


def checkpoint_iteration(
    df: DataFrame, iteration: int, **metrics: Column
) -> MaterializedFrame:
    """Checkpoint the state of an iterative algorithm that self-joins its state.

    A checkpoint inherits its plan's size estimate, and every self-join squares that estimate until
    computing it stalls the planner. Periodically writing a table resets the estimate.
    """
    return materialize_with_stats(
        df, as_table=iteration % _TABLE_WRITE_INTERVAL == 0, **metrics
    )
