"""Upsert products by name, overwriting all other attributes."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.constraints import with_violation
from trastienda.operators.lookups import join_parent
from trastienda.plans.loading.dimensions import Dimension
from trastienda.plans.loading.guard import LoadResult
from trastienda.plans.staging.products import stage_products
from trastienda.schemas.raw import PRODUCT_MASTER
from trastienda.schemas.staged import STAGED_PRODUCTS
from trastienda.schemas.stored import CATEGORIES, PRODUCTS
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

# A product staged under several categories is assigned the category that sorts last.
PRODUCT_DIMENSION = Dimension(
    "load_products",
    PRODUCTS,
    key="nombre",
    order="category",
    mutable=("categoria_id", "descripcion", "precio_lista", "activo"),
)


def screen_staged_products(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Map staged products to warehouse columns and add a rejection `reason` to invalid rows."""
    products = staged.selectExpr(
        "category_id AS categoria_id",
        "name AS nombre",
        "description AS descripcion",
        "list_price AS precio_lista",
        "active AS activo",
    )
    with_category = join_parent(products, categories, "categoria_id", category="nombre")
    validated = with_violation(with_category, PRODUCTS, {CATEGORIES.name: categories})
    return validated.withColumnRenamed("violation", "reason")


def upsert_products(
    staging: Staging, warehouse: Warehouse, strict: bool = False
) -> LoadResult:
    """Validate the staged products and upsert them into the warehouse."""
    validated = screen_staged_products(
        staging.read(STAGED_PRODUCTS), warehouse.read(CATEGORIES)
    )
    return PRODUCT_DIMENSION.load(validated, staging, warehouse, strict)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the master sheet's products, and return every product with its outcome."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    warehouse = tables.trial_warehouse()
    stage_products(tables.raw_path(PRODUCT_MASTER), staging, warehouse)
    return upsert_products(staging, warehouse).outcomes.selectExpr(
        "nombre AS name",
        "categoria_id AS category_id",
        "descripcion AS description",
        "precio_lista AS list_price",
        "activo AS active",
        "outcome",
        "stored_id",
        "id",
    )
