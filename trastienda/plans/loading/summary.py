"""Dry runs of the dimension upserts, for reviewing changes before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.money import safe_divide
from trastienda.operators.dedupe import dedupe_keep_last
from trastienda.operators.frames import union_all
from trastienda.plans.loading.customers import (
    CUSTOMER_DIMENSION,
    screen_staged_customers,
)
from trastienda.plans.loading.products import PRODUCT_DIMENSION, screen_staged_products
from trastienda.plans.loading.variants import VARIANT_DIMENSION, screen_staged_variants
from trastienda.plans.staging.customers import clean_customers
from trastienda.plans.staging.products import screen_products
from trastienda.plans.staging.variants import screen_variants, valid_variants
from trastienda.schemas.model import MONEY
from trastienda.schemas.raw import CUSTOMER_SHEET, PRODUCT_MASTER
from trastienda.schemas.stored import (
    CATEGORIES,
    COLORS,
    CUSTOMERS,
    LOCALITIES,
    PRODUCTS,
    SIZES,
)
from trastienda.sources.tables import Tables


def upsert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each upsert would insert, update, skip and reject. Nothing is written."""
    tables = Tables(spark, data_dir)
    master = tables.read(PRODUCT_MASTER)
    categories = tables.read(CATEGORIES)
    customers = clean_customers(tables.read(CUSTOMER_SHEET))
    products = screen_products(master, categories).filter("reason IS NULL")
    variants = valid_variants(
        screen_variants(master, tables.read(COLORS), tables.read(SIZES))
    )
    validated_by_dimension = {
        CUSTOMER_DIMENSION: screen_staged_customers(
            customers, tables.read(CUSTOMERS), tables.read(LOCALITIES)
        ),
        PRODUCT_DIMENSION: screen_staged_products(products, categories),
        VARIANT_DIMENSION: screen_staged_variants(variants, tables),
    }
    return union_all(
        dimension.summarize(tables.read(dimension.table), validated).select(
            F.lit(dimension.table.name).alias("table_name"), "*"
        )
        for dimension, validated in validated_by_dimension.items()
    )


def price_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products whose list price would change if the master sheet were loaded."""
    tables = Tables(spark, data_dir)
    categories = tables.read(CATEGORIES)
    staged = screen_products(tables.read(PRODUCT_MASTER), categories).filter(
        "reason IS NULL"
    )
    incoming_prices = (
        screen_staged_products(staged, categories)
        .filter("reason IS NULL")
        .groupBy("nombre")
        .agg(
            F.max_by("precio_lista", PRODUCT_DIMENSION.order)
            .cast(MONEY)
            .alias("new_price")
        )
    )
    stored_products = tables.read(PRODUCTS).select("id", "nombre", "precio_lista")
    old_price = F.col("precio_lista")
    new_price = F.col("new_price")
    return (
        dedupe_keep_last(stored_products, ["nombre"], "id")
        .join(incoming_prices, "nombre")
        .filter(new_price != old_price)
        .select(
            F.col("id").alias("product_id"),
            F.col("nombre").alias("name"),
            old_price.alias("old_price"),
            new_price,
            safe_divide(new_price - old_price, old_price).alias("change_rate"),
        )
    )
