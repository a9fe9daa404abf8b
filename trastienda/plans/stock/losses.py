"""Inventory shrinkage and customer returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.functions.money import safe_divide
from trastienda.functions.times import month_start
from trastienda.plans.stock.movements import with_signed_quantity
from trastienda.schemas.codes import BREAKAGE, CUSTOMER_RETURN, EXPIRY, SALE
from trastienda.schemas.model import UNROUNDED_TOTAL
from trastienda.schemas.stored import STOCK_MOVEMENTS
from trastienda.sources.tables import Tables

_REPORTED_MOVEMENT_TYPES = {
    "sold": SALE,
    "broken": BREAKAGE,
    "expired": EXPIRY,
    "returned": CUSTOMER_RETURN,
}


def shrinkage_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly shrinkage and return rates per branch, relative to units sold.

    `shrink_cost` is the total cost of broken and expired goods.
    """
    kind = F.col("kind")
    cost = F.col("quantity") * F.col("unit_cost")
    rates = {
        "shrink_rate": safe_divide(F.col("broken") + F.col("expired"), F.col("sold")),
        "return_rate": safe_divide(F.col("returned"), F.col("sold")),
    }
    return (
        with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
        .filter(kind.isin(*_REPORTED_MOVEMENT_TYPES.values()) & F.isnotnull("moved_at"))
        .groupBy("branch_id", month_start("moved_at").alias("month_start"))
        .agg(
            *(
                total("quantity", kind == code).alias(name)
                for name, code in _REPORTED_MOVEMENT_TYPES.items()
            ),
            total(cost, kind.isin(BREAKAGE, EXPIRY), UNROUNDED_TOTAL).alias(
                "shrink_cost"
            ),
        )
        .withColumns(rates)
    )
