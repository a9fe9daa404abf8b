"""Resolve each staged variant's product ID and upsert the variants by SKU."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.constraints import with_violation
from trastienda.operators.lookups import join_parent, resolve_key
from trastienda.plans.loading.dimensions import NO_PARENT, Dimension
from trastienda.plans.loading.guard import LoadResult
from trastienda.plans.staging.variants import stage_variants
from trastienda.schemas.raw import PRODUCT_MASTER
from trastienda.schemas.staged import STAGED_VARIANTS
from trastienda.schemas.stored import CATEGORIES, COLORS, PRODUCTS, SIZES, VARIANTS
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

VARIANT_DIMENSION = Dimension(
    "load_variants",
    VARIANTS,
    key="sku",
    order="producto_id",
    mutable=("producto_id", "talle_id", "color_id", "stock_minimo"),
)


def resolve_product(
    variants: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add `producto_id` by looking up each variant's `product` and `category` names."""
    product_lookup = join_parent(
        products, categories, "categoria_id", "inner", category="nombre"
    )
    return resolve_key(
        variants,
        product_lookup,
        {"category": "category", "product": "nombre"},
        "producto_id",
    )


def screen_staged_variants(staged: DataFrame, tables: Tables | Warehouse) -> DataFrame:
    """Map staged variants to warehouse columns and add a rejection `reason` to invalid rows."""
    df = resolve_product(staged, tables.read(PRODUCTS), tables.read(CATEGORIES))
    df = df.withColumnsRenamed({"size_id": "talle_id", "min_stock": "stock_minimo"})
    ref_tables = {table.name: tables.read(table) for table in (SIZES, COLORS)}
    reason = F.when(F.isnull("producto_id"), NO_PARENT).otherwise(F.col("violation"))
    return (
        with_violation(df, VARIANTS, ref_tables)
        .withColumn("reason", reason)
        .drop("violation")
    )


def upsert_variants(
    staging: Staging, warehouse: Warehouse, strict: bool = False
) -> LoadResult:
    """Upsert the staged variants, skipping those with no matching product even in strict mode."""
    validated = screen_staged_variants(staging.read(STAGED_VARIANTS), warehouse)
    return VARIANT_DIMENSION.load(validated, staging, warehouse, strict)


def load_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the master sheet's variants, and return every variant with its outcome."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    warehouse = tables.trial_warehouse()
    stage_variants(tables.raw_path(PRODUCT_MASTER), staging, warehouse)
    return upsert_variants(staging, warehouse).outcomes.selectExpr(
        "sku",
        "producto_id AS product_id",
        "talle_id AS size_id",
        "color_id",
        "stock_minimo AS min_stock",
        "outcome",
        "stored_id",
        "id",
    )
