"""Sales data mart: a denormalized table of sale lines for reporting tools."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trastienda.functions.times import UNDATED, month_label
from trastienda.operators.lookups import broadcast_if_small, join_parent
from trastienda.plans.views import get_sales_for_month
from trastienda.schemas import stored
from trastienda.schemas.model import Table
from trastienda.sources import files
from trastienda.sources.outputs import write_table
from trastienda.sources.scratch import make_scratch_path
from trastienda.sources.tables import Tables


def build_sales_mart(headers: DataFrame, lines: DataFrame, tables: Tables) -> DataFrame:
    """Build one row per sale line. Unmatched foreign keys yield nulls and never drop the line."""

    def join_names(df: DataFrame, table: Table, **foreign_keys: str) -> DataFrame:
        for name, foreign_key in foreign_keys.items():
            parent = tables.read(stored.WAREHOUSE_TABLES[table[foreign_key].parent])
            df = join_parent(df, parent, foreign_key, **{name: "nombre"})
        return df

    def join_columns(
        df: DataFrame, parent: DataFrame, foreign_key: str, *columns: str
    ) -> DataFrame:
        return join_parent(df, parent, foreign_key, **{name: name for name in columns})

    # Carry only lookup ids through the large joins, then add their names from the small tables.
    header_ids = ("sucursal_id", "metodo_pago_id", "campania_id", "localidad_id")
    variant_ids = ("categoria_id", "color_id", "talle_id")
    customers = tables.read(stored.CUSTOMERS)
    products = tables.read(stored.PRODUCTS)
    headers = join_columns(headers, customers, "cliente_id", "localidad_id")
    variants = join_columns(
        tables.read(stored.VARIANTS), products, "producto_id", "nombre", "categoria_id"
    )
    lines = join_columns(
        lines, headers, "venta_id", "fecha_hora", "canal_venta", *header_ids
    )
    lines = join_columns(lines, variants, "variante_id", "sku", "nombre", *variant_ids)

    localities = join_names(
        tables.read(stored.LOCALITIES), stored.LOCALITIES, province="provincia_id"
    )
    lines = join_columns(
        lines, broadcast_if_small(localities), "localidad_id", "province"
    )
    lines = join_names(
        lines,
        stored.SALE_HEADERS,
        branch="sucursal_id",
        payment_method="metodo_pago_id",
        campaign="campania_id",
    )
    lines = join_names(lines, stored.VARIANTS, color="color_id", size_name="talle_id")
    lines = join_names(lines, stored.PRODUCTS, category="categoria_id")
    return join_names(lines, stored.SALE_LINES, promotion="promocion_id").selectExpr(
        "id AS line_id",
        "venta_id AS sale_id",
        "fecha_hora AS sold_at",
        "canal_venta AS channel",
        "branch",
        "payment_method",
        "campaign",
        "province AS customer_province",
        "sku",
        "nombre AS product",
        "category",
        "color",
        "size_name",
        "promotion",
        "cantidad AS quantity",
        "subtotal AS revenue",
        "CAST(subtotal - cantidad * costo_unitario_historico AS DECIMAL(38, 2)) AS margin",
    )


def publish_sales_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the mart partitioned by sale month, and return the rows written.

    If `month` is given, as `yyyy-MM` or `undated`, only that partition is overwritten.
    """
    if month is not None and not re.fullmatch(rf"\d{{4}}-\d\d|{UNDATED}", month):
        raise ValueError(f"month must be yyyy-MM or {UNDATED}, not {month!r}")
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_scratch_path(spark, "mart")
    if month and month != UNDATED:
        sales = get_sales_for_month(tables, date.fromisoformat(f"{month}-01"))
    else:
        sales = tables.read(stored.SALE_HEADERS), tables.read(stored.SALE_LINES)
    mart = build_sales_mart(*sales, tables)
    sale_month = month_label("sold_at")
    if month is None:
        mart_with_month = mart.withColumn("sale_month", sale_month)
        return write_table(
            mart_with_month, output_dir, "sale_month", replace=True
        ).drop("sale_month")
    partition_dir = files.join(output_dir, f"sale_month={month}")
    return write_table(mart.filter(sale_month == month), partition_dir, replace=True)
