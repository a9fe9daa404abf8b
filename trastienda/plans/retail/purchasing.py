"""Purchase cost audits and supplier spend."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.functions.money import estimate_cost, safe_divide
from trastienda.functions.text import normalize_sku
from trastienda.functions.times import month_start
from trastienda.operators.asof import as_of_join
from trastienda.operators.dedupe import dedupe_keep_last
from trastienda.operators.lookups import join_parent, lookup, with_group_aggregates
from trastienda.plans.staging.purchases import purchase_lines, extract_purchase_headers
from trastienda.plans.staging.sales import screen_sales, valid_sale_lines
from trastienda.plans.views import get_variants_with_products
from trastienda.schemas.codes import CANCELLED, PENDING, RECEIVED
from trastienda.schemas.raw import PURCHASE_EXPORT, POS_EXPORT
from trastienda.schemas.stored import SUPPLIERS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

# Business assumption: cost is 40% of list price, and buyers negotiate up to 10% off that cost.
COST_SHARE = Decimal("0.4")
BEST_DEAL_SHARE = Decimal("0.9")


def agreed_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchase lines whose agreed cost is outside the expected range.

    Each line that matches a stored variant gets a `band`: below, within or above the cost range
    estimated from its list price.
    """
    tables = Tables(spark, data_dir)
    list_prices = get_variants_with_products(tables).select("sku", "id", "precio_lista")
    lines = purchase_lines(tables.read(PURCHASE_EXPORT)).withColumn(
        "sku", normalize_sku("sku")
    )
    agreed_cost = F.col("unit_cost")
    estimated_cost = estimate_cost(F.col("precio_lista"), COST_SHARE)
    floor_cost = estimate_cost(estimated_cost, BEST_DEAL_SHARE)
    band = (
        F.when(agreed_cost < floor_cost, "below")
        .when(agreed_cost > estimated_cost, "above")
        .otherwise("within")
    )
    return lookup(
        lines, dedupe_keep_last(list_prices, ["sku"], "id"), "sku", "inner"
    ).select(
        "seq",
        "supplier_id",
        agreed_cost.alias("agreed_cost"),
        estimated_cost.alias("estimated_cost"),
        floor_cost.alias("floor_cost"),
        band.alias("band"),
    )


def cost_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each POS line's recorded unit cost with the purchase cost as of the sale date.

    Uses the latest received order for the SKU dated on or before the ticket date. Stale POS costs
    distort all margin calculations.
    """
    tables = Tables(spark, data_dir)
    sku = normalize_sku("sku").alias("sku")
    lines = valid_sale_lines(screen_sales(tables.read(POS_EXPORT)))
    sales = with_group_aggregates(
        lines, ["ticket_nro"], day=F.to_date(F.min_by("sold_at", "seq"))
    ).select("seq", sku, "day", F.col("unit_cost").alias("recorded_cost"))
    purchases = (
        purchase_lines(tables.read(PURCHASE_EXPORT))
        .filter(F.col("status") == RECEIVED)
        .select("seq", sku, F.col("order_date").alias("day"), "unit_cost")
    )
    return as_of_join(
        sales, purchases, ["sku"], position="day", tiebreak="seq"
    ).selectExpr(
        "seq",
        "recorded_cost",
        "match.seq AS purchase_seq",
        "match.day AS purchase_date",
        "match.unit_cost AS purchase_cost",
        "CAST(recorded_cost - match.unit_cost AS DECIMAL(18, 2)) AS cost_gap",
    )


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend per supplier, broken down by order status.

    `received_share` is the supplier's share of the month's received order value, a measure of
    supplier concentration.
    """
    tables = Tables(spark, data_dir)
    statuses = {"received": RECEIVED, "pending": PENDING, "cancelled": CANCELLED}
    sum_exprs = [
        total("total", F.col("status") == status).alias(name)
        for name, status in statuses.items()
    ]
    monthly_spend = materialize(
        extract_purchase_headers(tables.read(PURCHASE_EXPORT))
        .groupBy("supplier_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("order_count"), *sum_exprs)
    )
    with_totals = with_group_aggregates(
        monthly_spend, ["month_start"], all_received=F.sum("received")
    )
    return join_parent(
        with_totals, tables.read(SUPPLIERS), "supplier_id", supplier="nombre"
    ).select(
        "supplier_id",
        "month_start",
        "supplier",
        "order_count",
        *statuses,
        safe_divide(F.col("received"), F.col("all_received")).alias("received_share"),
    )
