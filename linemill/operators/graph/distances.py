"""Shortest-path distances to a small set of target nodes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.graph.core import Graph, checkpoint_iteration
from linemill.operators.skew import FactTable, lookup_join
from linemill.plans.materialize import materialize_with_stats

_ITERATIONS_BEFORE_SHORTCUTS = 16


def distances_to(graph: Graph, targets: DataFrame) -> DataFrame:
    """Return `(target, name, distance)`: the minimum hops to a target from each other node reaching it.

    `targets` is a single-column DataFrame of node names, all handled in one breadth-first search.
    On deep graphs, the search also uses shortcut edges that double in length with each iteration.
    The result is still exact, because every shortcut represents a real path and the search stops
    only when no edge reduces a distance.
    """
    candidate_cols = ["target", "src", F.col("distance") + F.col("length"), F.lit(None)]
    min_aggs = [F.min("distance").alias("distance"), F.min("before").alias("before")]
    is_improved = ~F.col("distance").eqNullSafe(F.col("before"))

    target_nodes = lookup_join(
        graph.nodes.frame, targets.toDF("name"), ["name"], "left_semi"
    )
    frontier = distances = materialize_with_stats(
        target_nodes.selectExpr("name AS target", "id", "0L AS distance")
    )
    unit_edges = graph.edges.frame.selectExpr("src", "dst AS id", "1L AS length")
    shortcuts = _generate_shortcut_edges(unit_edges, longest=graph.nodes.rows)
    with FactTable(unit_edges, ["id"]) as edges:
        for iteration in count(1):
            if not frontier.rows:
                break
            previous = distances.frame.selectExpr(
                "target", "id", "distance", "distance AS before"
            )
            candidates = previous.union(edges.join(frontier).select(candidate_cols))
            if iteration > _ITERATIONS_BEFORE_SHORTCUTS:
                candidates = candidates.union(
                    lookup_join(next(shortcuts), distances, ["id"]).select(
                        candidate_cols
                    )
                )
            min_distances = candidates.groupBy("target", "id").agg(*min_aggs)
            distances = checkpoint_iteration(
                min_distances, iteration, improved=F.count_if(is_improved)
            )
            frontier = distances.where(is_improved, rows=distances.figures["improved"])
    with_names = lookup_join(
        distances.frame.where(F.col("distance") > 0), graph.nodes, ["id"]
    )
    return with_names.select("target", "name", F.col("distance").cast("int"))


def _generate_shortcut_edges(
    unit_edges: DataFrame, longest: int
) -> Iterator[DataFrame]:
    """Yield `(src, id, length)` DataFrames for paths of 2, 4, 8, ... edges, then restart from 2.

    Only one outgoing edge is followed per node, so each DataFrame has at most one row per node.
    """
    successors = materialize_with_stats(
        unit_edges.groupBy("src").agg(F.min("id").alias("id"))
    )
    shortcuts, length = successors, 1
    for iteration in count(1):
        if not shortcuts.rows or length > longest:
            shortcuts, length = successors, 1
        next_hops = shortcuts.select(F.col("src").alias("id"), F.col("id").alias("end"))
        doubled = lookup_join(shortcuts.frame, next_hops, ["id"]).select(
            "src", F.col("end").alias("id")
        )
        shortcuts = checkpoint_iteration(doubled, iteration)
        length = 2 * length
        yield shortcuts.frame.withColumn("length", F.lit(length))
