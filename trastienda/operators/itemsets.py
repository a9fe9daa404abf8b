"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FPGrowth has no size limit, so a few large, overlapping baskets make it enumerate
exponentially many itemsets. Here only frequent itemsets are extended, and only within the baskets
that contain them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup
from trastienda.sources.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    Returns `items` and `baskets` (the support count). `basket_items` has the columns `basket` and
    `item`, and must contain only individually frequent items. The support threshold limits the
    number of such items, which bounds the basket size.
    """
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("rest")
    )
    # Each row counts the baskets containing the prefix `items` and the higher-sorting items `rest`.
    candidates = baskets.select(
        F.slice("rest", 1, 0).alias("items"), "rest", F.lit(1).alias("baskets")
    )
    itemset_dfs = []
    for _ in range(2, max_size + 1):
        candidates = materialize(_extend_itemsets(candidates))
        extensions = materialize(
            candidates.select("items", F.explode("rest").alias("item"), "baskets")
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        itemset_dfs.append(
            extensions.selectExpr("array_append(items, item) AS items", "baskets")
        )
        extensions_by_prefix = extensions.groupBy("items").agg(
            F.collect_list("item").alias("viable")
        )
        candidates = lookup(
            candidates, extensions_by_prefix, "items", "inner"
        ).selectExpr("items", "array_intersect(rest, viable) AS rest", "baskets")
    return union_all(itemset_dfs)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each prefix by one item, once for each item in `rest` except the last.

    Regrouping merges baskets with the same prefix and suffix, and distributes a large basket
    across many tasks.
    """
    return (
        candidates.filter("size(rest) > 1")
        .selectExpr("*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (at, item)")
        .groupBy(
            F.expr("array_append(items, item) AS items"),
            F.expr("slice(rest, at + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
