"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the lowest hash. The graph shrinks by a
roughly constant fraction regardless of shape, so even a long chain takes O(log n) iterations.
Fully contracted components drop out, and the edge count never increases.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.lookups import lookup
from trastienda.sources.scratch import materialize


def build_star_edges(
    members: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Connect nodes that share a key with one edge `(a, b)` from each to the key's lowest node."""
    hubs = members.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_last")
    )
    joined_df = lookup(members, hubs.filter("b != _last"), keys, "inner")
    return joined_df.select(F.col(node_col).alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked by edges `(a, b)` with its component's `lowest` node and `size`."""
    label_mappings = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges))
        if label_mappings and edges.isEmpty():
            break
        label_mappings.append(materialize(_find_merge_targets(edges, iteration)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )

    # Compose the mappings from last (smallest) to first, so that each is joined only once.
    labels = label_mappings.pop()
    while label_mappings:
        labels = _relabel_nodes(label_mappings.pop(), "label", labels)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return lookup(labels, components, "label", "inner").drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Set each node's `label` to the node with the lowest hash among itself and its neighbours.

    The first iteration orders by node value instead, which fully contracts every star from
    `build_star_edges`.
    """

    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), node_col) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    a, b = rank_node("a"), rank_node("b")
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("label"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unmapped nodes unchanged."""
    joined_df = lookup(
        df, labels.selectExpr(f"node AS {column}", "label AS _target"), column
    )
    return joined_df.withColumn(column, F.coalesce("_target", column)).drop("_target")
