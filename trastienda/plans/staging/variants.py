"""Stage one variant per SKU from the product master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.money import fill_int
from trastienda.functions.rules import first_failed_label
from trastienda.functions.text import normalize_sku, strip_text
from trastienda.operators.lookups import lookup, resolve_key
from trastienda.plans.reporting import Report, report
from trastienda.schemas.raw import PRODUCT_MASTER
from trastienda.schemas.staged import STAGED_VARIANTS
from trastienda.schemas.stored import COLORS, SIZES
from trastienda.session import run_concurrently
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse


def screen_variants(
    master: DataFrame, colors: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Validate rows, adding `normal_sku`, `min_stock`, IDs and a rejection `reason` if invalid.

    SKUs are deduplicated by keeping the first row with a valid minimum stock. Colour and size are
    resolved afterwards. If either lookup fails for that row, the SKU is rejected instead of
    falling back to a later duplicate, which may describe a different garment.
    """
    rows = master.withColumns(
        {
            "normal_sku": normalize_sku("sku"),
            "min_stock": fill_int(F.col("stock_minimo")),
        }
    )
    has_min_stock = F.col("min_stock") >= 0
    first_rows = (
        rows.filter(has_min_stock)
        .groupBy("normal_sku")
        .agg(F.min("seq").alias("first_seq"))
    )
    rows = lookup(rows, first_rows, "normal_sku")
    rows = resolve_key(rows, colors, {"color": "nombre"}, "color_id")
    rows = resolve_key(rows, sizes, {"talle": "nombre"}, "size_id")
    reason = first_failed_label(
        {
            "missing_data": F.isnotnull("normal_sku"),
            "min_stock": has_min_stock,
            "duplicate_sku": F.col("seq") == F.col("first_seq"),
            "color": F.isnotnull("color_id"),
            "size": F.isnotnull("size_id"),
        }
    )
    return rows.withColumn("reason", reason)


def valid_variants(screened: DataFrame) -> DataFrame:
    """Return the valid variants. Products are referenced by name, as they may not be loaded yet."""
    return screened.filter("reason IS NULL").select(
        F.col("normal_sku").alias("sku"),
        strip_text("categoria").alias("category"),
        strip_text("producto").alias("product"),
        "size_id",
        "color_id",
        "min_stock",
    )


def stage_variants(input_path: str, staging: Staging, warehouse: Warehouse) -> Report:
    """Stage the product master's valid variants, and quarantine its rejected rows."""
    source = read_raw(staging.spark, input_path, PRODUCT_MASTER)
    screened = materialize(
        screen_variants(source.rows, warehouse.read(COLORS), warehouse.read(SIZES))
    )
    rejects = screened.select(*PRODUCT_MASTER.columns, "reason")
    variant_count, rejected, unknown_colors, unknown_sizes = run_concurrently(
        staging.spark,
        lambda: staging.write(STAGED_VARIANTS, valid_variants(screened)),
        lambda: staging.quarantine("stage_variants", rejects, source.unreadable),
        lambda: staging.list_values(
            "unknown_colors", screened.filter("reason = 'color'"), "color"
        ),
        lambda: staging.list_values(
            "unknown_sizes", screened.filter("reason = 'size'"), "talle"
        ),
    )
    return report(
        "stage_variants",
        variants=variant_count,
        rejected=rejected,
        unknown_colors=unknown_colors,
        unknown_sizes=unknown_sizes,
    )


def transform_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product master's variants and return the staged rows."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    stage_variants(tables.raw_path(PRODUCT_MASTER), staging, tables.trial_warehouse())
    return staging.read(STAGED_VARIANTS)
