"""Distributed connected components, computed without collecting the graph to the driver.

Every edge points from a ``node`` to a smaller ``parent``. Two steps alternate until each component
is a star, following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). First,
each task runs union-find on its local edges, which are partitioned by ``node``. Then pointer
jumping redirects every edge from its parent to that parent's smallest parent. The number of
iterations is logarithmic in the graph's diameter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.batches import Columns, map_groups, columns_to_numpy
from hoopcast.llm.tables import checkpoint_and_count
from hoopcast.operators.skew import counted_hot_keys, salted_join
from hoopcast.runtime import LoopState

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``parent``, the smallest node in its component.

    ``edges`` should come from ``build_star_edges``, which leaves one edge per node in each chunk.
    """
    state = LoopState(edges.sparkSession, "components")
    endpoints_expr = "inline(array(struct(node, parent), struct(parent AS node, bigint(NULL) AS parent)))"
    while True:
        star_edges = map_groups(
            edges,
            ["node"],
            lambda chunk: build_star_edges(*columns_to_numpy(chunk, "node", "parent")),
            EDGE_SCHEMA,
        )
        edges = state.store(star_edges)
        degrees, n_unconverged = checkpoint_and_count(
            edges.selectExpr(endpoints_expr)
            .groupBy("node")
            .agg(
                *to_columns(
                    "min(parent) AS best", "count(parent) AS up", "count(*) AS count"
                )
            ),
            "up > 0 AND count > 1",
        )
        if not n_unconverged:
            return edges
        grandparents = degrees.where("up > 0").selectExpr("node AS parent", "best")
        hot_keys = counted_hot_keys(degrees, ["node"])
        edges = salted_join(
            edges, grandparents, ["parent"], "left", hot_keys
        ).selectExpr("node", "coalesce(best, parent) AS parent")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return one ``EDGE_SCHEMA`` edge from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
