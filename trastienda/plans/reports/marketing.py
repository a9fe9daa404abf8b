"""Promotion and campaign performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.money import safe_divide
from trastienda.functions.times import chronological_sort_keys
from trastienda.plans.retail.promotions import promotion_periods
from trastienda.plans.views import get_dated_lines
from trastienda.schemas.model import COUNT
from trastienda.schemas.stored import CAMPAIGNS, PROMOTIONS, SALE_HEADERS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables


def promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's units, revenue, margin and lines sold outside its active period.

    `uptake` is its share of all lines sold while it was active. Unused promotions are included.
    """
    tables = Tables(spark, data_dir)
    promotions = tables.read(PROMOTIONS)
    daily_sales = materialize(
        get_dated_lines(tables)
        .groupBy(F.to_date("sold_at").alias("day"), "promocion_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("cantidad").alias("units"),
            F.sum("subtotal").alias("revenue"),
            F.sum(F.expr("subtotal - cantidad * costo_unitario_historico")).alias(
                "margin"
            ),
        )
    )
    promotion_totals = daily_sales.groupBy(
        F.col("promocion_id").alias("promotion_id")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "units", "revenue", "margin")
        )
    )
    uses_promotion = F.col("promocion_id") == F.col("promotion_id")
    period_counts = (
        promotion_periods(promotions)
        .join(daily_sales, "day")
        .groupBy("promotion_id")
        .agg(
            F.sum("line_count").alias("all"),
            total("line_count", uses_promotion, COUNT).alias("own"),
        )
    )
    line_count, period_promo_lines, period_lines = (
        coalesce_zero(name, COUNT) for name in ("line_count", "own", "all")
    )
    return (
        promotions.selectExpr("id AS promotion_id")
        .join(promotion_totals, "promotion_id", "left")
        .join(period_counts, "promotion_id", "left")
        .select(
            "promotion_id",
            line_count.alias("line_count"),
            coalesce_zero("units", COUNT).alias("units"),
            coalesce_zero("revenue").alias("revenue"),
            coalesce_zero("margin").alias("margin"),
            (line_count - period_promo_lines).alias("lines_outside"),
            period_lines.alias("period_lines"),
            safe_divide(period_promo_lines, period_lines).alias("uptake"),
        )
    )


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's tickets, buyers, revenue and revenue-to-budget ratio.

    `new_buyers` counts customers whose first purchase is attributed to the campaign. Campaigns
    with no sales are included.
    """
    tables = Tables(spark, data_dir)
    headers = tables.read(SALE_HEADERS).withColumnRenamed("campania_id", "campaign_id")
    sales = (
        headers.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("cliente_id").alias("buyers"),
            F.sum("total_venta").alias("revenue"),
        )
    )
    first_campaign = F.min_by(
        "campaign_id", F.struct(*chronological_sort_keys("fecha_hora", "id"))
    )
    new_buyer_counts = (
        headers.groupBy("cliente_id")
        .agg(first_campaign.alias("campaign_id"))
        .groupBy("campaign_id")
        .agg(F.count("*").alias("new_buyers"))
    )
    return (
        tables.read(CAMPAIGNS)
        .withColumnRenamed("id", "campaign_id")
        .join(sales, "campaign_id", "left")
        .join(new_buyer_counts, "campaign_id", "left")
        .select(
            "campaign_id",
            *(
                coalesce_zero(name, COUNT).alias(name)
                for name in ("tickets", "buyers", "new_buyers")
            ),
            coalesce_zero("revenue").alias("revenue"),
            safe_divide(coalesce_zero("revenue"), F.col("presupuesto")).alias(
                "revenue_per_budget"
            ),
        )
    )
