"""Identify overdue purchase orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.operators.lookups import lookup
from trastienda.plans.retail.lead_times import (
    dedupe_orders,
    compute_lead_times,
    get_active_order_lines,
)
from trastienda.schemas.codes import PENDING
from trastienda.schemas.stored import PURCHASE_HEADERS, PURCHASE_LINES
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables


def overdue_orders(
    spark: SparkSession, data_dir: str, today: date = date(2026, 1, 1)
) -> DataFrame:
    """Return pending orders that have been open longer than their supplier's p90 lead time.

    Deliveries are evaluated as of `today`: a line delivered later counts as outstanding and does
    not contribute to `usual_days`. Duplicate and undated orders are excluded, as are suppliers with
    no deliveries.
    """
    tables = Tables(spark, data_dir)
    lines = get_active_order_lines(
        dedupe_orders(tables.read(PURCHASE_HEADERS)), tables.read(PURCHASE_LINES)
    )
    delivery_date = F.when(F.col("fecha_entrega") <= today, F.col("fecha_entrega"))
    lines = materialize(lines.withColumn("fecha_entrega", delivery_date))
    is_outstanding = F.isnull("fecha_entrega")
    line_amount = F.expr("cantidad * costo_unitario_pactado")
    pending_orders = (
        lines.filter(F.col("status") == PENDING)
        .withColumn("days_open", F.datediff(F.lit(today), "ordered"))
        .groupBy(F.col("compra_id").alias("order_id"), "supplier_id", "days_open")
        .agg(
            F.count_if(~is_outstanding).alias("delivered_lines"),
            F.count_if(is_outstanding).alias("awaited_lines"),
            total(line_amount, is_outstanding).alias("awaited_value"),
        )
    )
    p90_lead_times = compute_lead_times(lines).selectExpr(
        "supplier_id", "p90_days AS usual_days"
    )
    open_orders = lookup(
        pending_orders.filter("awaited_lines > 0"),
        p90_lead_times,
        "supplier_id",
        "inner",
    )
    return open_orders.filter("days_open > usual_days")
