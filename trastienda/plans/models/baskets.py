"""Market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.itemsets import frequent_itemsets
from trastienda.operators.lookups import lookup
from trastienda.plans.views import with_product_id
from trastienda.schemas.stored import SALE_LINES
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.001,
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of products frequently bought together, for planning bundles and displays.

    An itemset must reach `min_support` and appear in at least `min_baskets` baskets. `lift` is the
    ratio of its support to the support expected if its products were bought independently.
    """
    tables = Tables(spark, data_dir)
    lines = with_product_id(tables.read(SALE_LINES), tables)
    basket_items = materialize(
        lines.selectExpr("venta_id AS basket", "product_id AS item").distinct()
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).first()[0]
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    freq_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )

    itemsets = frequent_itemsets(
        lookup(basket_items, freq_items, "item", "left_semi"), min_count, max_size
    )
    exploded = lookup(
        itemsets.withColumn("item", F.explode("items")), freq_items, "item", "inner"
    )
    support = F.col("baskets") / basket_count
    return exploded.groupBy(F.col("items").alias("product_ids"), "baskets").agg(
        support.alias("support"),
        (support / F.product(F.col("count") / basket_count)).alias("lift"),
    )
