"""Supplier lead time metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.functions.money import safe_divide
from trastienda.operators.dedupe import dedupe_keep_first
from trastienda.operators.lookups import join_parent
from trastienda.schemas.codes import CANCELLED, PENDING
from trastienda.schemas.model import COUNT
from trastienda.schemas.stored import PURCHASE_HEADERS, PURCHASE_LINES
from trastienda.sources.tables import Tables


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders by order number, keeping the lowest id and all unnumbered orders."""
    has_order_number = F.isnotnull("orden_compra_nro")
    deduped = dedupe_keep_first(
        orders.filter(has_order_number), ["orden_compra_nro"], "id"
    )
    return deduped.unionByName(orders.filter(~has_order_number))


def get_active_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines of dated, non-cancelled orders, adding `supplier_id`, `ordered` and `status`."""
    is_active = F.isnotnull("fecha_pedido") & ~F.col("estado_pedido").eqNullSafe(
        CANCELLED
    )
    header_cols = {
        "supplier_id": "proveedor_id",
        "ordered": "fecha_pedido",
        "status": "estado_pedido",
    }
    return join_parent(
        lines, orders.filter(is_active), "compra_id", "inner", **header_cols
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's order-to-delivery lead time in days and outstanding line count.

    Cancelled, undated and duplicate orders are excluded. Lines delivered before their order date
    are counted as misdated and excluded from the lead time statistics.
    """
    tables = Tables(spark, data_dir)
    orders = dedupe_orders(tables.read(PURCHASE_HEADERS))
    return compute_lead_times(
        get_active_order_lines(orders, tables.read(PURCHASE_LINES))
    )


def compute_lead_times(lines: DataFrame) -> DataFrame:
    """Compute line counts and the mean and quantiles of lead time for each supplier.

    `lines` is the output of `get_active_order_lines`.
    """
    lead_days = F.col("days")
    histogram = (
        lines.withColumn("days", F.datediff("fecha_entrega", "ordered"))
        .groupBy("supplier_id", "days")
        .agg(
            F.count_if(lead_days >= 0).alias("delivered"),
            F.count_if(lead_days < 0).alias("misdated"),
            F.count_if(lead_days.isNull() & (F.col("status") == PENDING)).alias(
                "awaited"
            ),
        )
    )
    # Window partitions stay small: one row per distinct lead time, regardless of line volume.
    supplier_window = Window.partitionBy("supplier_id")
    cumulative_counts = histogram.withColumns(
        {
            "through": F.sum("delivered").over(supplier_window.orderBy("days")),
            "all": F.sum("delivered").over(supplier_window),
        }
    )

    def compute_decile(decile: int) -> Column:
        reaches_decile = 10 * F.col("through") >= decile * F.col("all")
        return F.min(F.when(reaches_decile & (lead_days >= 0), lead_days))

    count_cols = ("delivered", "misdated", "awaited")
    return cumulative_counts.groupBy("supplier_id").agg(
        *(total(name, as_type=COUNT).alias(f"{name}_lines") for name in count_cols),
        safe_divide(F.sum(lead_days * F.col("delivered")), F.sum("delivered")).alias(
            "mean_days"
        ),
        compute_decile(5).alias("median_days"),
        compute_decile(9).alias("p90_days"),
        compute_decile(10).alias("max_days"),
    )
