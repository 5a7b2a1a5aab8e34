"""Iterative directed-graph algorithms, implemented as joins and aggregations on numeric node ids.

Every iteration is checkpointed, so plans stay short and an executor failure costs at most one
iteration. Messages to a high-degree node are aggregated before the shuffle, and its outgoing edges
are salted by `operators.skew`. Traversals run to convergence, with no limit on path length.
"""

from linemill.operators.graph.components import component_labels, connected_components
from linemill.operators.graph.core import Graph, build_graph
from linemill.operators.graph.cycles import cycle_groups
from linemill.operators.graph.distances import distances_to
from linemill.operators.graph.rank import page_rank

__all__ = [
    "Graph",
    "build_graph",
    "component_labels",
    "connected_components",
    "cycle_groups",
    "distances_to",
    "page_rank",
]
