"""Anomaly detection for incoming tickets, using historical sales as the baseline.

Each ticket is scored on price, quantity, hour and seller. Scores are normalized so that 1 is the
threshold for manual review, and the ticket's overall score is their maximum.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.text import normalize_sku
from trastienda.operators.lookups import join_parent, lookup
from trastienda.plans.staging.sales import (
    first_header_values,
    screen_sales,
    valid_sale_lines,
)
from trastienda.schemas.raw import POS_EXPORT
from trastienda.schemas.stored import (
    BRANCHES,
    EMPLOYEES,
    SALE_HEADERS,
    SALE_LINES,
    VARIANTS,
)
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

SIGNALS = ("price", "quantity", "hour", "seller")

# A log price or log quantity scores 1 at this many standard deviations from the mean.
_DEVIATION_THRESHOLD = 6
# An hour scores 1 when it is this many times less frequent than the channel's average hour.
_RARITY_THRESHOLD = 50
# A seller scores 1 at a branch where they have this many times fewer sales than at their main one.
_SELLER_BRANCH_THRESHOLD = 5
# Floor on the standard deviation, so zero-variance history doesn't turn small changes into outliers.
_MIN_DEVIATION = 0.05


def _score_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Score each line's log price against its SKU mean and log quantity against the global mean."""
    log_price = F.log1p("precio_unitario_cobrado")
    log_quantity = F.ln("cantidad")
    sku_stats = materialize(
        history.groupBy("sku").agg(
            F.avg(log_price).alias("usual_price"),
            F.var_pop(log_price).alias("price_variance"),
            F.count("*").alias("lines"),
            F.sum(log_quantity).alias("quantities"),
            F.sum(log_quantity**2).alias("squares"),
        )
    )
    # Most SKUs have too few sales to estimate their own variance, so pool it across all SKUs.
    pooled = sku_stats.selectExpr(
        "try_divide(sum(price_variance * lines), sum(lines - 1))",
        "sum(quantities) / sum(lines)",
        "sum(squares) / sum(lines) - pow(sum(quantities) / sum(lines), 2)",
    )
    price_variance, quantity_mean, quantity_variance = (
        value or 0.0 for value in pooled.first()
    )

    def scaled_z_score(deviation: Column, variance: float) -> Column:
        return deviation / (
            _DEVIATION_THRESHOLD * math.sqrt(max(variance, _MIN_DEVIATION**2))
        )

    price_deviation = F.abs(F.log1p("unit_price") - F.col("usual_price"))
    joined = lookup(lines.withColumn("sku", normalize_sku("sku")), sku_stats, "sku")
    return joined.withColumns(
        {
            "price": scaled_z_score(price_deviation, price_variance),
            "quantity": scaled_z_score(
                F.ln("quantity") - quantity_mean, quantity_variance
            ),
        }
    )


def _with_rarity(
    tickets: DataFrame, history: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add a rarity score comparing the frequency of each `input_col` value to the channel average."""
    counts = history.groupBy("channel", input_col).agg(F.count("*").alias("_seen"))
    avg_counts = counts.groupBy("channel").agg(F.avg("_seen").alias("_average"))
    rarity = (F.col("_average") + 1) / (F.coalesce("_seen", F.lit(0)) + 1)
    joined = lookup(
        lookup(tickets, counts, ["channel", input_col]), avg_counts, "channel"
    )
    return joined.withColumn(output_col, F.log(float(_RARITY_THRESHOLD), rarity)).drop(
        "_seen", "_average"
    )


def seller_history(
    headers: DataFrame, employees: DataFrame, branches: DataFrame
) -> DataFrame:
    """Count `tickets` per seller and `branch`, identifying branches by name as the POS does.

    Sales dated before the seller's hire date are data errors and are excluded.
    """
    with_hire_date = join_parent(
        headers, employees, "empleado_id", hired="fecha_ingreso"
    )
    valid_sales = with_hire_date.filter("(to_date(fecha_hora) < hired) IS NOT TRUE")
    with_branch = join_parent(
        valid_sales, branches, "sucursal_id", "inner", branch="nombre"
    )
    employee_id = F.col("empleado_id").alias("employee_id")
    return with_branch.groupBy(employee_id, "branch").agg(F.count("*").alias("tickets"))


def _with_seller_score(tickets: DataFrame, seller_counts: DataFrame) -> DataFrame:
    """Add a score for how rarely the seller sells at the ticket's branch versus their main one."""
    seller_counts = materialize(seller_counts)
    max_counts = seller_counts.groupBy("employee_id").agg(
        F.max("tickets").alias("usual")
    )
    known_branches = seller_counts.groupBy("branch").agg(
        F.lit(True).alias("has_history")
    )
    joined = lookup(
        lookup(tickets, seller_counts, ["employee_id", "branch"]),
        max_counts,
        "employee_id",
    )
    branch_rarity = (F.col("usual") + 1) / (F.coalesce("tickets", F.lit(0)) + 1)
    score = F.when(
        F.col("has_history"), F.log(float(_SELLER_BRANCH_THRESHOLD), branch_rarity)
    )
    return lookup(joined, known_branches, "branch").withColumn("seller", score)


def score_tickets(
    lines: DataFrame,
    past_headers: DataFrame,
    past_lines: DataFrame,
    seller_counts: DataFrame,
) -> DataFrame:
    """Compute ticket anomaly scores from valid POS lines. `past_lines` must include `sku`.

    A signal with no historical baseline, such as a new SKU's price or a new hire, scores 0.
    """
    tickets = (
        _score_lines(lines, past_lines)
        .groupBy("ticket_nro")
        .agg(
            *first_header_values("sold_at", "channel", "branch", "employee_id"),
            F.max("price").alias("price"),
            F.max("quantity").alias("quantity"),
        )
        .withColumn("hour_of_day", F.hour("sold_at"))
    )
    past_hours = past_headers.selectExpr(
        "canal_venta AS channel", "hour(fecha_hora) AS hour_of_day"
    )
    tickets = _with_rarity(tickets, past_hours, "hour_of_day", "hour")
    tickets = _with_seller_score(tickets, seller_counts)

    scores = {name: F.round(F.greatest(name, F.lit(0.0)), 4) for name in SIGNALS}
    max_score = F.greatest(*scores.values())
    reasons = F.array_compact(
        F.array(*(F.when(score >= 1, name) for name, score in scores.items()))
    )
    return tickets.select(
        "ticket_nro",
        "sold_at",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        max_score.alias("score"),
        (max_score >= 1).alias("flagged"),
        reasons.alias("reasons"),
    )


def flag_unusual_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous incoming tickets for review.

    Every ticket gets a `score`. Tickets scoring 1 or more are `flagged`, and `reasons` lists the
    signals that reached the threshold.
    """
    tables = Tables(spark, data_dir)
    lines = valid_sale_lines(screen_sales(tables.read(POS_EXPORT)))
    past_lines = join_parent(
        tables.read(SALE_LINES),
        tables.read(VARIANTS),
        "variante_id",
        "inner",
        sku="sku",
    )
    headers = tables.read(SALE_HEADERS)
    seller_counts = seller_history(
        headers, tables.read(EMPLOYEES), tables.read(BRANCHES)
    )
    return score_tickets(lines, headers, past_lines, seller_counts)
