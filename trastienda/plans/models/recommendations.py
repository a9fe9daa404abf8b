"""Top-N product recommendations per customer.

Customers are segmented by favourite product. A product's score is its share of the segment's other
purchases, shrunk toward its global share for small segments. Each purchase belongs to one segment,
so training scales linearly: it needs neither a self-join of each customer's purchases nor a cross
join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.operators.frames import explode_range, union_all
from trastienda.operators.lookups import MAX_BROADCAST_ROWS, lookup, force_shuffle_join
from trastienda.operators.ordered import accumulate, row_number
from trastienda.plans.views import get_dated_lines, with_product_id
from trastienda.schemas.stored import SALE_LINES
from trastienda.session import run_concurrently
from trastienda.sizing import bounded_tasks
from trastienda.sources.outputs import write_table
from trastienda.sources.scratch import materialize, make_scratch_path
from trastienda.sources.tables import Tables

# Strength of the global popularity prior, as a pseudo-count of purchases added to each segment.
_PRIOR_PURCHASES = 300
_RANKS_PER_TASK = 500_000
# Rank and candidate rows are narrow, so even a small partition holds many rows.
_MEGABYTES_PER_TASK = 8


def recommend(purchases: DataFrame, places: int) -> DataFrame:
    """Return the top `places` products for each customer, excluding those already purchased.

    `purchases` must be materialized, with one row per (`customer_id`, `product_id`) and its line
    count in `lines`.

    The result is exact. For a customer who bought n products, the best new products fall within the
    top n + `places` of the segment and global rankings, so only those ranks are read.
    """
    purchase_count = purchases.count()
    prior = F.count("*") * (_PRIOR_PURCHASES / max(purchase_count, 1))
    products = materialize(purchases.groupBy("product_id").agg(prior.alias("prior")))
    can_broadcast = products.count() <= MAX_BROADCAST_ROWS
    priors = F.broadcast(products) if can_broadcast else force_shuffle_join(products)
    preference_key = F.struct("lines", "prior", "product_id")
    customers = materialize(
        lookup(purchases, priors, "product_id")
        .groupBy("customer_id")
        .agg(
            F.max(preference_key)["product_id"].alias("favourite"),
            F.count("*").alias("bought"),
        )
    )
    segment_counts = (
        lookup(purchases, force_shuffle_join(customers), "customer_id", "inner")
        .filter("product_id != favourite")
        .groupBy("favourite", "product_id")
        .count()
    )
    segment_weights = lookup(segment_counts, priors, "product_id").selectExpr(
        "favourite", "product_id", "count + prior AS weight"
    )
    segment_ranking, global_ranking = run_concurrently(
        purchases.sparkSession,
        lambda: _rank_by_weight(materialize(segment_weights), ["favourite"]),
        lambda: _rank_by_weight(products.withColumnRenamed("prior", "weight"), []),
    )

    task_count = (purchase_count + places * customers.count()) // _RANKS_PER_TASK + 1
    ranks = explode_range(customers, F.col("bought") + places, "rank", task_count)
    # The top global ranks are hot keys that every customer joins to, so broadcast them.
    is_top_rank = F.col("rank") <= MAX_BROADCAST_ROWS
    candidate_sources = [
        lookup(
            ranks, force_shuffle_join(segment_ranking), ["favourite", "rank"], "inner"
        ),
        lookup(ranks, F.broadcast(global_ranking.filter(is_top_rank)), "rank", "inner"),
        lookup(
            ranks.filter(~is_top_rank),
            force_shuffle_join(global_ranking),
            "rank",
            "inner",
        ),
    ]
    candidates = (
        union_all([*candidate_sources, purchases])
        .groupBy("customer_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in ("weight", "favourite", "lines")))
        .filter("lines IS NULL")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("weight"), "product_id"
    )
    ranked = candidates.withColumn("place", F.row_number().over(rank_window))
    top_candidates = ranked.filter(F.col("place") <= places)
    segment_totals = customers.groupBy("favourite").agg(
        F.sum(F.col("bought") - 1).alias("others")
    )
    score = F.col("weight") / (F.col("others") + _PRIOR_PURCHASES)
    return lookup(
        top_candidates, force_shuffle_join(segment_totals), "favourite"
    ).select("customer_id", "place", "product_id", score.alias("score"))


def _rank_by_weight(weights: DataFrame, keys: list[str]) -> DataFrame:
    return accumulate(
        weights, keys, [-F.col("weight"), "product_id"], rank=row_number()
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
    places: int = 10,
) -> DataFrame:
    """Write and return each customer's recommendations, based on purchases before `cutoff`."""
    tables = Tables(spark, data_dir)
    past_lines = get_dated_lines(tables).filter(
        F.col("sold_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    lines = with_product_id(force_shuffle_join(past_lines), tables)
    purchases = lines.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("lines")
    )
    with bounded_tasks(tables.read(SALE_LINES), megabytes=_MEGABYTES_PER_TASK):
        recommendations = recommend(materialize(purchases), places)
        return write_table(
            recommendations, output_dir or make_scratch_path(spark, "recommendations")
        )
