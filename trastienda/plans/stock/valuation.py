"""Inventory valuation using FIFO and moving average costing.

Both methods usually process a variant's movements sequentially. Here they are expressed as
running sums, so that a high-volume variant can be split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.functions.money import safe_divide
from trastienda.functions.times import chronological_sort_keys
from trastienda.operators.asof import as_of_join
from trastienda.operators.ordered import (
    WindowFrame,
    accumulate,
    row_number,
    running_sum,
)
from trastienda.plans.stock.balances import STOCK_KEYS
from trastienda.plans.stock.movements import with_signed_quantity
from trastienda.schemas.codes import PURCHASE
from trastienda.schemas.model import LEDGER_AMOUNT, UNROUNDED_TOTAL
from trastienda.schemas.stored import STOCK_MOVEMENTS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables


def fifo_costs(movements: DataFrame) -> DataFrame:
    """Compute each outflow's quantity covered by inflows and the FIFO cost of that quantity.

    Inflow and outflow units are accumulated separately per variant and branch. An outflow consumes
    a range of unit positions, so its cost is the cumulative inflow cost at the end of the range
    minus that at the start. An as-of join finds the inflow containing each boundary.
    """
    flows = movements.filter("quantity > 0").withColumn(
        "unit_cost", F.expr("nvl(unit_cost, 0.00)")
    )
    running_totals = accumulate(
        flows,
        [*STOCK_KEYS, "is_inflow"],
        chronological_sort_keys("moved_at", "movement_id"),
        units=running_sum("quantity"),
        cost=running_sum(F.col("quantity") * F.col("unit_cost")),
    )
    inflows = running_totals.filter("is_inflow").selectExpr(
        *STOCK_KEYS,
        "movement_id",
        "units - quantity AS position",
        "cost - quantity * unit_cost AS cost_before",
        "quantity",
        "unit_cost",
    )
    outflow_bounds = (
        running_totals.filter("NOT is_inflow")
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .selectExpr(
            *STOCK_KEYS,
            "movement_id",
            "side",
            "IF(side > 0, units, units - quantity) AS position",
        )
    )
    joined = as_of_join(
        outflow_bounds, inflows, STOCK_KEYS, position="position", tiebreak="movement_id"
    )

    inflow, side = F.col("match"), F.col("side")
    offset = F.least(F.col("position") - inflow["position"], inflow["quantity"]).cast(
        LEDGER_AMOUNT
    )
    cumulative_measures = {
        "quantity": (F.col("position"), LEDGER_AMOUNT),
        "covered": (inflow["position"] + offset, LEDGER_AMOUNT),
        "fifo_cost": (
            inflow["cost_before"] + offset * inflow["unit_cost"],
            UNROUNDED_TOTAL,
        ),
    }
    return joined.groupBy("movement_id").agg(
        *(
            total(F.when(side > 0, value).otherwise(-value), as_type=as_type).alias(
                name
            )
            for name, (value, as_type) in cumulative_measures.items()
        )
    )


def fifo_cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost of goods for each outflow.

    Inflows posted after an outflow can still cover it. If `covered` is less than `quantity`, the
    branch's outflows exceeded its total inflows.
    """
    return fifo_costs(
        with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
    )


def average_costs(movements: DataFrame) -> DataFrame:
    """Compute each variant's final stock and moving average cost, updated at every purchase.

    A purchase scales the previous average by a decay factor of `stock / (stock + quantity)`, or
    resets it if there was no stock or prior cost. The final average is therefore a sum of purchase
    costs, each weighted by its share of the resulting stock and by the decay factors of all later
    purchases. Only the stock balance before each purchase requires the full ledger.
    """
    sort_keys = chronological_sort_keys("moved_at", "movement_id")
    quantity = F.col("quantity")
    stock_before = F.col("stock_before")
    history = accumulate(
        movements,
        ["variant_id"],
        sort_keys,
        stock_before=running_sum("signed_quantity", WindowFrame.BEFORE),
    )
    is_costed = (F.col("kind") == PURCHASE) & (quantity > 0) & F.isnotnull("unit_cost")
    columns = (
        "variant_id",
        "moved_at",
        "movement_id",
        "quantity",
        "unit_cost",
        "stock_before",
    )
    log_decay = F.when(
        stock_before > 0, -F.log1p(safe_divide(quantity, stock_before))
    ).otherwise(float("-inf"))
    purchases = accumulate(
        materialize(history.filter(is_costed).select(*columns)),
        ["variant_id"],
        sort_keys,
        number=row_number(),
        log_kept_later=running_sum(log_decay, WindowFrame.AFTER),
    )
    has_costed_stock = (F.col("number") > 1) & (stock_before > 0)
    purchase_share = F.when(
        has_costed_stock, safe_divide(quantity, stock_before + quantity)
    ).otherwise(1.0)
    weight = purchase_share * F.exp(F.coalesce("log_kept_later", F.lit(0.0)))
    average_cost = F.sum(weight * F.col("unit_cost")).alias("average_cost")
    return (
        movements.groupBy("variant_id")
        .agg(total("signed_quantity").alias("stock"))
        .join(purchases.groupBy("variant_id").agg(average_cost), "variant_id", "left")
        .withColumn("stock_value", F.col("stock") * F.col("average_cost"))
    )


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the stock on hand at its moving average purchase cost.

    Returns one row per variant across all branches. The value is null if no purchase has a cost.
    """
    return average_costs(
        with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
    )
