"""Reconciliation checks across sale headers, sale lines and the stock ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.rules import first_matching_label
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import join_parent
from trastienda.schemas.codes import CUSTOMER_RETURN, SALE
from trastienda.schemas.model import TOTAL
from trastienda.schemas.stored import SALE_HEADERS, SALE_LINES, STOCK_MOVEMENTS
from trastienda.sources.tables import Tables


def reconcile_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find subtotals that aren't quantity times price, and totals that aren't their lines' sum."""
    line_checks = lines.selectExpr(
        "'line' AS kind",
        "id AS row_id",
        "venta_id AS sale_id",
        "subtotal AS recorded",
        "cantidad * precio_unitario_cobrado AS expected",
    )
    expected_totals = lines.groupBy(F.col("venta_id").alias("id")).agg(
        F.sum("subtotal").alias("expected")
    )
    header_checks = headers.join(expected_totals, "id", "left").selectExpr(
        "'header' AS kind",
        "id AS row_id",
        "id AS sale_id",
        "total_venta AS recorded",
        "expected",
    )
    expected = coalesce_zero("expected")
    difference = (F.col("recorded") - expected).cast(TOTAL)
    mismatches = line_checks.unionByName(header_checks).filter(difference != 0)
    return mismatches.withColumns({"expected": expected, "difference": difference})


def reconcile_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored sale subtotals and totals to the cent.

    The load accepts POS subtotals as is and keeps the header total when lines are dropped, so both
    kinds of error surface here. Returns one row per mismatched line or header.
    """
    tables = Tables(spark, data_dir)
    return reconcile_totals(tables.read(SALE_HEADERS), tables.read(SALE_LINES))


def reconcile_ledger_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quantities sold against the sale movements in the stock ledger.

    Returns one row per mismatched sale and variant. `finding` says whether the ledger entry or the
    sale line is missing, or only the quantity differs.
    """
    tables = Tables(spark, data_dir)
    sale_lines = tables.read(SALE_LINES).selectExpr(
        "venta_id AS sale_id", "variante_id AS variant_id", "cantidad AS sold"
    )
    ledger_entries = (
        tables.read(STOCK_MOVEMENTS)
        .filter((F.col("tipo_movimiento_id") == SALE) & F.isnotnull("referencia_id"))
        .selectExpr(
            "referencia_id AS sale_id",
            "variante_id AS variant_id",
            "cantidad AS posted",
        )
    )
    finding = (
        F.when(F.count("posted") == 0, "not_posted")
        .when(F.count("sold") == 0, "not_sold")
        .otherwise("quantity")
    )
    return (
        union_all([sale_lines, ledger_entries])
        .groupBy("sale_id", "variant_id")
        .agg(
            total("sold").alias("sold"),
            total("posted").alias("posted"),
            finding.alias("finding"),
        )
        .filter("sold != posted")
    )


def unsupported_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer returns that are inconsistent with the sale they reference.

    `finding` is the first reason that applies: the variant isn't in the sale, more units were
    returned than sold, or the return predates the sale.
    """
    tables = Tables(spark, data_dir)
    returns = (
        tables.read(STOCK_MOVEMENTS)
        .filter(F.col("tipo_movimiento_id") == CUSTOMER_RETURN)
        .groupBy(
            F.col("referencia_id").alias("sale_id"),
            F.col("variante_id").alias("variant_id"),
        )
        .agg(
            total("cantidad").alias("returned"),
            F.min("fecha_hora").alias("returned_at"),
        )
    )
    sold_quantities = (
        tables.read(SALE_LINES)
        .groupBy(
            F.col("venta_id").alias("sale_id"), F.col("variante_id").alias("variant_id")
        )
        .agg(F.sum("cantidad").alias("sold"))
    )
    finding = first_matching_label(
        {
            "not_sold": F.isnull("sold"),
            "more_than_sold": F.col("returned") > F.col("sold"),
            "before_sale": F.col("returned_at") < F.col("sold_at"),
        }
    )
    returns_with_sale_time = join_parent(
        returns, tables.read(SALE_HEADERS), "sale_id", sold_at="fecha_hora"
    )
    return (
        returns_with_sale_time.join(sold_quantities, ["sale_id", "variant_id"], "left")
        .withColumns({"finding": finding, "sold": coalesce_zero("sold")})
        .filter("finding IS NOT NULL")
        .select("sale_id", "variant_id", "sold", "returned", "finding")
    )
