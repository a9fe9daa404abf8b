"""Subtree sums for a tree represented as paths from its root.

Exploding each node's values to all its ancestors produces a row count quadratic in the depth, and
aggregating level by level takes one pass per level. Instead, the tree is split into *bands* of a
fixed height, whose top-level nodes are the *band roots*:

1. Aggregate the values within each band to their band roots.
2. The band roots form a contracted tree, whose depth is divided by the band height. Aggregate it
   recursively to get their full subtree sums.
3. Explode the other nodes to their ancestors within the band, and the band root totals to their
   ancestors in the band above.

Each node thus produces at most `height` rows, and the number of passes is logarithmic in the depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm import corpus


def with_band_ancestors(steps: DataFrame, height: int) -> DataFrame:
    """Replace `parent` with `above`, the ancestors from the parent's band root down to the parent.

    Each row of `steps` is the `node` at a `depth` on a `path`. The root, at depth 0, has no parent.
    """
    band_window = Window.partitionBy(
        "path", F.floor((F.col("depth") - 1) / height)
    ).orderBy("depth")
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return steps.withColumn(
        "above", F.collect_list("parent").over(running_window)
    ).drop("parent")


def compute_subtree_sums(
    nodes: DataFrame,
    steps: DataFrame,
    value_cols: Sequence[str],
    height: int,
    max_depth: int,
) -> DataFrame:
    """Sum `value_cols` over the subtree of each `node`, including the node itself.

    Args:
        nodes: One row per `node`, with its `depth`, `above` and value columns.
        steps: All steps of all paths, as returned by `with_band_ancestors`.
        height: The band height, at least 2.
        max_depth: The maximum depth of any node.
    """
    is_band_root = F.col("depth") % height == 0

    def sum_by_node(df: DataFrame, node: Column) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in value_cols]
        return df.select(node.alias("node"), *value_cols).groupBy("node").agg(*sums)

    root_sums = sum_by_node(
        nodes, F.when(is_band_root, F.col("node")).otherwise(F.get("above", 0))
    )
    if max_depth >= height:
        root_steps = steps.filter(is_band_root).select(
            "path",
            F.floor(F.col("depth") / height).alias("depth"),
            "node",
            F.get("above", 0).alias("parent"),
        )
        root_steps = corpus.store(with_band_ancestors(root_steps, height))
        band_roots = corpus.store(
            root_steps.drop("path").distinct().join(root_sums, "node")
        )
        root_sums = compute_subtree_sums(
            band_roots, root_steps, value_cols, height, max_depth // height
        )

    root_rows = (
        nodes.filter(is_band_root).select("node", "above").join(root_sums, "node")
    )
    contributions = (
        nodes.filter(~is_band_root).select(root_rows.columns).unionByName(root_rows)
    )
    # Skip the first ancestor: it is a band root, so its sum is already complete.
    return sum_by_node(
        contributions,
        F.explode(F.array_append(F.slice("above", 2, height), F.col("node"))),
    )
