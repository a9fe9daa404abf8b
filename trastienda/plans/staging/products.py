"""Aggregate the product master from one row per colour and size to one row per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import first_non_null, mean_money
from trastienda.functions.rules import first_failed_label
from trastienda.functions.text import is_filled, strip_text
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import resolve_key
from trastienda.plans.reporting import Report, report
from trastienda.schemas.raw import PRODUCT_MASTER
from trastienda.schemas.staged import STAGED_PRODUCTS
from trastienda.schemas.stored import CATEGORIES
from trastienda.session import run_concurrently
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse


def group_products(master: DataFrame) -> DataFrame:
    """Group master rows by trimmed category and name, excluding rows where either is blank.

    Each product gets its first non-null description and unweighted mean list price, and is active
    if any of its rows is active.
    """
    return (
        master.filter(is_filled("categoria") & is_filled("producto"))
        .groupBy(
            strip_text("categoria").alias("category"),
            strip_text("producto").alias("name"),
        )
        .agg(
            strip_text(first_non_null("descripcion", "seq")).alias("description"),
            mean_money("precio_lista").alias("list_price"),
            F.bool_or("activo").alias("active"),
        )
    )


def screen_products(master: DataFrame, categories: DataFrame) -> DataFrame:
    """Group and validate products, adding `category_id` and a rejection `reason` if invalid."""
    products = resolve_key(
        group_products(master), categories, {"category": "nombre"}, "category_id"
    )
    validation_rules = {
        "price": F.col("list_price") >= 0,
        "category": F.isnotnull("category_id"),
    }
    return products.withColumn("reason", first_failed_label(validation_rules))


def stage_products(input_path: str, staging: Staging, warehouse: Warehouse) -> Report:
    """Stage valid products, and quarantine invalid ones and rows missing a category or name."""
    source = read_raw(staging.spark, input_path, PRODUCT_MASTER)
    products = materialize(screen_products(source.rows, warehouse.read(CATEGORIES)))
    reason = first_failed_label(
        {"missing_data": is_filled("categoria") & is_filled("producto")}
    )
    master_rows = source.rows.select(*PRODUCT_MASTER.columns, reason.alias("reason"))
    validated = union_all([master_rows, products])
    unmatched = products.filter("reason = 'category'")
    staged_count, rejected_count, unknown_categories = run_concurrently(
        staging.spark,
        lambda: staging.write(STAGED_PRODUCTS, products.filter("reason IS NULL")),
        lambda: staging.quarantine("stage_products", validated, source.unreadable),
        lambda: staging.list_values("unknown_categories", unmatched, "category"),
    )
    return report(
        "stage_products",
        products=staged_count,
        rejected=rejected_count,
        unknown_categories=unknown_categories,
    )


def transform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products from the product master and return the staged rows."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    stage_products(tables.raw_path(PRODUCT_MASTER), staging, tables.trial_warehouse())
    return staging.read(STAGED_PRODUCTS)
