"""Replenishment reports: low stock, idle stock and reorder proposals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.money import safe_divide
from trastienda.functions.text import normalize_sku
from trastienda.plans.staging.purchases import purchase_lines
from trastienda.plans.stock.movements import with_signed_quantity
from trastienda.plans.views import get_variants_with_products
from trastienda.schemas.codes import CANCELLED, PENDING, SALE
from trastienda.schemas.model import COUNT, TOTAL
from trastienda.schemas.raw import PURCHASE_EXPORT
from trastienda.schemas.stored import STOCK_MOVEMENTS, VARIANTS
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse


def find_low_stock_variants(movements: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the variants whose total stock across branches is below their minimum.

    Variants without movements are treated as having zero stock.
    """
    stock = movements.groupBy("variant_id").agg(F.sum("signed_quantity").alias("stock"))
    return (
        variants.selectExpr("id AS variant_id", "sku", "stock_minimo AS min_stock")
        .join(stock, "variant_id", "left")
        .withColumn("stock", coalesce_zero("stock"))
        .filter("stock < min_stock")
        .withColumn("shortfall", (F.col("min_stock") - F.col("stock")).cast(TOTAL))
    )


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants whose total stock is below their minimum, with the shortfall."""
    tables = Tables(spark, data_dir)
    return find_low_stock_variants(
        with_signed_quantity(tables.read(STOCK_MOVEMENTS)), tables.read(VARIANTS)
    )


def reorder_proposals(
    spark: SparkSession, data_dir: str, demand_days: int = 30
) -> DataFrame:
    """Propose reorder quantities for active variants, each from its most recent supplier.

    The quantity is the minimum stock plus the units sold in the last `demand_days`, minus the
    units on hand or already on order.
    """
    tables = Tables(spark, data_dir)
    return propose_orders(tables.read(PURCHASE_EXPORT), tables, demand_days).drop(
        "unit_cost"
    )


def propose_orders(
    export: DataFrame, tables: Tables | Warehouse, demand_days: int
) -> DataFrame:
    """Build reorder proposals, using the latest non-cancelled line's supplier and `unit_cost`."""
    ledger = tables.read(STOCK_MOVEMENTS)
    last_day = ledger.agg(F.to_date(F.max("fecha_hora"))).first()[0]
    is_recent = F.datediff(F.lit(last_day), F.to_date("moved_at")) < demand_days
    stock_positions = (
        with_signed_quantity(ledger)
        .groupBy("variant_id")
        .agg(
            F.sum("signed_quantity").alias("stock"),
            total("quantity", is_recent & (F.col("kind") == SALE)).alias("demand"),
        )
    )
    status = F.col("status")
    recency_key = F.when(status != CANCELLED, F.struct("order_date", "seq"))
    purchases_by_sku = (
        purchase_lines(export)
        .groupBy(normalize_sku("sku").alias("sku"))
        .agg(
            total("quantity", status == PENDING, COUNT).alias("on_order"),
            *(
                F.max_by(name, recency_key).alias(name)
                for name in ("supplier_id", "unit_cost")
            ),
        )
    )
    stock = coalesce_zero("stock")
    demand = coalesce_zero("demand")
    on_order = coalesce_zero("on_order", COUNT)
    reorder_quantity = coalesce_zero("stock_minimo") + demand - stock - on_order
    return (
        get_variants_with_products(tables)
        .filter("activo")
        .withColumnRenamed("id", "variant_id")
        .join(stock_positions, "variant_id", "left")
        .join(purchases_by_sku, "sku", "left")
        .select(
            "variant_id",
            stock.alias("stock"),
            demand.alias("demand"),
            on_order.alias("on_order"),
            F.ceil(reorder_quantity).cast(COUNT).alias("proposed"),
            "supplier_id",
            "unit_cost",
        )
        .filter("proposed > 0")
    )


def idle_stock(spark: SparkSession, data_dir: str, idle_days: int = 180) -> DataFrame:
    """List each branch's stock with no sales for at least `idle_days`, for markdown or transfer.

    Idle days run from the last sale (or the first movement if never sold) to the last ledger date.
    """
    movements = with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
    day = F.to_date("moved_at")
    branch_stock = movements.groupBy("variant_id", "branch_id").agg(
        total("signed_quantity").alias("stock"),
        F.max(F.when(F.col("kind") == SALE, day)).alias("last_sold"),
        F.min(day).alias("first_moved"),
    )
    days_idle = F.datediff(
        movements.select(F.max(day)).scalar(), F.coalesce("last_sold", "first_moved")
    )
    in_stock = branch_stock.filter("stock > 0").withColumn("days_idle", days_idle)
    return in_stock.filter(F.col("days_idle") >= idle_days).drop("first_moved")


def size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each size's share of a category's sales with its share of the stock on hand."""
    tables = Tables(spark, data_dir)
    stock_positions = (
        with_signed_quantity(tables.read(STOCK_MOVEMENTS))
        .groupBy(F.col("variant_id").alias("id"))
        .agg(
            total("quantity", F.col("kind") == SALE).alias("sold"),
            F.sum("signed_quantity").alias("stock"),
        )
    )
    size_totals = (
        stock_positions.join(get_variants_with_products(tables), "id")
        .groupBy(
            F.col("categoria_id").alias("category_id"),
            F.col("talle_id").alias("size_id"),
        )
        .agg(
            total("sold").alias("sold"),
            total("stock", F.col("stock") > 0).alias("on_hand"),
        )
    )
    # Window partitions stay small: one row per size, and sizes are a manually maintained list.
    window = Window.partitionBy("category_id")
    measures = ("sold", "on_hand")
    return size_totals.withColumns(
        {
            f"{name}_share": safe_divide(F.col(name), F.sum(name).over(window))
            for name in measures
        }
    )
