"""Promotional pricing. Promotions apply to every product, may overlap, and never stack."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.draws import (
    DEFAULT_SEED,
    assign_weighted,
    random_choice,
    uniform,
)
from trastienda.functions.money import discount_price
from trastienda.functions.times import parse_timestamp
from trastienda.operators.lookups import join_parent
from trastienda.operators.periods import PeriodIndex
from trastienda.plans.views import with_product
from trastienda.schemas.model import TOTAL
from trastienda.schemas.raw import POS_EXPORT
from trastienda.schemas.stored import CUSTOMERS, PROMOTIONS, SALE_HEADERS, SALE_LINES
from trastienda.sources.tables import Tables

PROMOTED_SHARE = 0.2
TRIAL_WEIGHTS = MappingProxyType({"promotion": 20, "control": 80})


def promotion_periods(promotions: DataFrame) -> PeriodIndex:
    terms = promotions.selectExpr(
        "id AS promotion_id",
        "tipo_descuento",
        "valor_descuento",
        "fecha_inicio",
        "fecha_fin",
    )
    return PeriodIndex(terms, "fecha_inicio", "fecha_fin")


def active_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POS line's discounted price under every promotion active on its sale date.

    Returns one row per line and promotion. All lines with a parseable timestamp are considered.
    """
    tables = Tables(spark, data_dir)
    sale_date = F.to_date(parse_timestamp(F.col("fecha_hora")))
    lines = tables.read(POS_EXPORT).withColumn("day", sale_date)
    discounted_price = discount_price(
        F.col("precio_unitario_cobrado"),
        F.col("tipo_descuento"),
        F.col("valor_descuento"),
    )
    matches = promotion_periods(tables.read(PROMOTIONS)).join(lines, "day")
    return matches.select(
        "seq", "promotion_id", discounted_price.alias("discounted_price")
    )


def promote_lines(
    lines: DataFrame, promotions: DataFrame, share: float, seed: int
) -> DataFrame:
    """Apply a random active promotion to a fraction `share` of the lines, and price all lines.

    `lines` must have `line_id`, `day` and `list_price`.
    """
    periods = promotion_periods(promotions.filter("valor_descuento IS NOT NULL"))
    is_promoted = uniform("line_id", seed, "promoted") < share
    selected_promotion = F.when(
        is_promoted, random_choice("running", "line_id", seed, "promotion")
    )
    discounted_price = discount_price(
        F.col("list_price"),
        F.col("chosen.tipo_descuento"),
        F.col("chosen.valor_descuento"),
    )
    return (
        periods.collect_into(lines, "day", "running")
        .withColumn("chosen", selected_promotion)
        .select(
            "line_id",
            "list_price",
            F.size("running").alias("running_count"),
            "chosen.promotion_id",
            F.coalesce(discounted_price, "list_price").cast(TOTAL).alias("price"),
        )
    )


def apply_promotions(
    spark: SparkSession,
    data_dir: str,
    share: float = PROMOTED_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate historical sales with a fraction `share` of the lines sold on promotion.

    Each stored line is repriced from its list price. Selection is deterministic for a given seed.
    """
    tables = Tables(spark, data_dir)
    lines = tables.read(SALE_LINES).withColumnRenamed("id", "line_id")
    lines = join_parent(
        lines, tables.read(SALE_HEADERS), "venta_id", "inner", sold_at="fecha_hora"
    )
    dated_lines = with_product(lines, tables).withColumn("day", F.to_date("sold_at"))
    return promote_lines(dated_lines, tables.read(PROMOTIONS), share, seed)


def split_customers_weighted(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = TRIAL_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign customers to weighted experiment groups to measure a promotion's effect.

    Assignment depends only on the customer id, weights and seed, so it is stable when other
    customers are added or removed.
    """
    group_label = assign_weighted("id", weights, seed, "customer_group")
    customers = Tables(spark, data_dir).read(CUSTOMERS)
    return customers.select(
        F.col("id").alias("customer_id"), group_label.alias("group_label")
    )
