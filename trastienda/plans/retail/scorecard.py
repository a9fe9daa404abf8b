"""Supplier scorecard based on relative performance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.lookups import with_group_aggregates
from trastienda.operators.ordered import (
    WindowFrame,
    accumulate,
    running_max,
    running_sum,
)
from trastienda.plans.retail.lead_times import (
    dedupe_orders,
    compute_lead_times,
    get_active_order_lines,
)
from trastienda.schemas.codes import CANCELLED
from trastienda.schemas.stored import PURCHASE_HEADERS, PURCHASE_LINES
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

BEST_SCORE = 5

# Maps each score column to its metric. Lower metric values are better.
_METRICS = {
    "lead_score": "lead_days",
    "cancel_score": "cancel_rate",
    "cost_score": "cost_ratio",
}


def compute_cost_ratios(lines: DataFrame) -> DataFrame:
    """Compute `value`, the ratio of each positive cost to the previous one by supplier and variant.

    Costs are converted to integer cents so that equal ratios produce identical doubles.
    """
    cents = (F.col("costo_unitario_pactado") * 100).cast("long")
    priced_lines = lines.withColumn("cents", cents).filter("cents > 0")
    previous_line = running_max(F.struct("ordered", "id", "cents"), WindowFrame.BEFORE)
    with_previous = accumulate(
        priced_lines,
        ["supplier_id", "variante_id"],
        ["ordered", "id"],
        previous=previous_line,
    )
    cost_pairs = with_previous.filter("previous IS NOT NULL")
    return cost_pairs.selectExpr("supplier_id", "cents / previous.cents AS value")


def _rank_distinct_values(df: DataFrame, group_col: str) -> DataFrame:
    """Rank each distinct `value` within its group.

    `lower` and `equal` count the rows with a smaller or the same value; `all` is the group size.
    """
    counts = df.groupBy(group_col, "value").agg(F.count("*").alias("equal"))
    counts = materialize(with_group_aggregates(counts, [group_col], all=F.sum("equal")))
    ranked = accumulate(counts, [group_col], ["value"], through=running_sum("equal"))
    return ranked.withColumn("lower", F.col("through") - F.col("equal")).drop("through")


def compute_supplier_metrics(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute per-supplier `order_count`, mean `lead_days`, `cancel_rate` and median `cost_ratio`."""
    orders = materialize(dedupe_orders(headers.drop("total_compra")))
    lines = materialize(
        get_active_order_lines(
            orders, lines.drop("cantidad", "sucursal_id", "seq_origen")
        )
    )
    cancel_rates = orders.groupBy(F.col("proveedor_id").alias("supplier_id")).agg(
        F.count("*").alias("order_count"),
        (F.count_if(F.col("estado_pedido") == CANCELLED) / F.count("*")).alias(
            "cancel_rate"
        ),
    )
    lead_times = compute_lead_times(lines).selectExpr(
        "supplier_id", "mean_days AS lead_days"
    )
    is_median = F.expr("2 * `lower` < `all` AND `all` <= 2 * (`lower` + equal)")
    medians = _rank_distinct_values(compute_cost_ratios(lines), "supplier_id").filter(
        is_median
    )
    cost_ratios = medians.selectExpr("supplier_id", "value AS cost_ratio")
    return cancel_rates.join(lead_times, "supplier_id", "left").join(
        cost_ratios, "supplier_id", "left"
    )


def score_suppliers(metrics: DataFrame) -> DataFrame:
    """Score each supplier on its non-null metrics, and average the scores into `grade`.

    Scores are quintile-based: one point is deducted for each fifth of the suppliers with that
    metric that perform strictly better. `metrics` should already be materialized.
    """
    metric_values = metrics.unpivot(
        "supplier_id", [*_METRICS.values()], "measure", "value"
    ).dropna()
    score = F.expr(f"CAST({BEST_SCORE} - {BEST_SCORE} * `lower` DIV `all` AS INT)")
    score_lookup = _rank_distinct_values(metric_values, "measure").select(
        "measure", "value", score.alias("score")
    )

    def get_score(metric: str) -> Column:
        return F.max(F.when(F.col("measure") == metric, F.col("score")))

    return (
        metric_values.join(score_lookup, ["measure", "value"])
        .groupBy("supplier_id")
        .agg(
            *(get_score(metric).alias(name) for name, metric in _METRICS.items()),
            F.round(F.avg("score")).cast("int").alias("grade"),
        )
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each supplier from 1 to 5 on lead time, cancellation rate and cost changes.

    Duplicate orders are excluded. `cost_ratio` is the lower median of the ratios between a line's
    cost and the supplier's previous cost for that variant, over dated, non-cancelled orders. The
    three scores are weighted equally, and missing metrics are ignored.
    """
    tables = Tables(spark, data_dir)
    metrics = compute_supplier_metrics(
        tables.read(PURCHASE_HEADERS), tables.read(PURCHASE_LINES)
    )
    metrics = materialize(
        metrics.select("supplier_id", "order_count", *_METRICS.values())
    )
    return metrics.join(score_suppliers(metrics), "supplier_id")
