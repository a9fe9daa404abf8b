"""Common joins of stored tables, shared by many queries. Spark prunes unused columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.lookups import join_parent
from trastienda.operators.ranges import build_range_filter
from trastienda.schemas.model import TIME
from trastienda.schemas.stored import PRODUCTS, SALE_HEADERS, SALE_LINES, VARIANTS
from trastienda.sources.filing import get_line_partitions
from trastienda.sources.tables import Tables


def get_dated_headers(tables: Tables) -> DataFrame:
    """Return sale headers with a non-null timestamp."""
    return tables.read(SALE_HEADERS).filter("fecha_hora IS NOT NULL")


def get_dated_lines(tables: Tables) -> DataFrame:
    """Inner join sale lines to dated headers, adding `sold_at`, `branch_id` and `customer_id`."""
    header_columns = {
        "sold_at": "fecha_hora",
        "branch_id": "sucursal_id",
        "customer_id": "cliente_id",
    }
    return join_parent(
        tables.read(SALE_LINES),
        get_dated_headers(tables),
        "venta_id",
        "inner",
        **header_columns
    )


def get_sales_for_month(tables: Tables, first_day: date) -> tuple[DataFrame, DataFrame]:
    """Return a month's sale headers and the lines that pass a range filter on their ids.

    In a warehouse, other months' partitions are pruned. In a snapshot, both filters are pushed
    down to the scans.
    """
    start, end = (
        F.add_months(F.lit(first_day), offset).cast(TIME) for offset in (0, 1)
    )
    sold_at = F.col("fecha_hora")
    months = [first_day.isoformat()[:7]]
    headers = tables.read(SALE_HEADERS, months).filter(
        (sold_at >= start) & (sold_at < end)
    )
    in_id_range = build_range_filter(headers, "id")
    return headers, tables.read(SALE_LINES, get_line_partitions(months)).filter(
        in_id_range("venta_id")
    )


def get_variants_with_products(tables: Tables) -> DataFrame:
    """Inner join variants to products, adding the category, list price and active flag."""
    variants = tables.read(VARIANTS)
    products = tables.read(PRODUCTS)
    product_columns = {
        name: name for name in ("categoria_id", "precio_lista", "activo")
    }
    return join_parent(variants, products, "producto_id", "inner", **product_columns)


def with_product_id(lines: DataFrame, tables: Tables) -> DataFrame:
    """Inner join lines to variants, adding `product_id`."""
    variants = tables.read(VARIANTS)
    return join_parent(
        lines, variants, "variante_id", "inner", product_id="producto_id"
    )


def with_product(lines: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join lines to products through their variants, adding `category_id` and `list_price`."""
    product_columns = {"category_id": "categoria_id", "list_price": "precio_lista"}
    return join_parent(
        lines, get_variants_with_products(tables), "variante_id", how, **product_columns
    )
