"""Running stock balances, month-end snapshots and stockout periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.times import chronological_sort_keys, month_start
from trastienda.operators.calendar import forward_fill_months
from trastienda.operators.ordered import accumulate, running_sum
from trastienda.plans.stock.movements import with_signed_quantity
from trastienda.schemas.model import TOTAL
from trastienda.schemas.stored import STOCK_MOVEMENTS
from trastienda.sources.outputs import write_table
from trastienda.sources.scratch import make_scratch_path
from trastienda.sources.tables import Tables

STOCK_KEYS = ["variant_id", "branch_id"]


def stock_balance(movements: DataFrame) -> DataFrame:
    """Add the running `balance` per variant and branch, in chronological order."""
    sort_keys = chronological_sort_keys("moved_at", "movement_id")
    balances = accumulate(
        movements, STOCK_KEYS, sort_keys, balance=running_sum("signed_quantity")
    )
    return balances.withColumn("balance", F.col("balance").cast(TOTAL))


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger movement with the resulting stock balance.

    Balances are per variant and branch. Late-arriving movements are ordered by event time, and
    null timestamps sort last.
    """
    movements = with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
    return stock_balance(movements).select(
        "movement_id", *STOCK_KEYS, "signed_quantity", "balance"
    )


def monthly_snapshot(movements: DataFrame) -> DataFrame:
    """Compute monthly inflows, outflows and closing stock per variant.

    Rows span from the variant's first month through the last month in the ledger.
    """
    dated = movements.filter("moved_at IS NOT NULL").withColumn(
        "month", month_start("moved_at")
    )
    is_inflow = F.col("is_inflow")
    flows = dated.groupBy("variant_id", "month").agg(
        total("quantity", is_inflow).alias("units_in"),
        total("quantity", ~is_inflow).alias("units_out"),
    )
    # After aggregation, each window partition has one row per month regardless of movement volume.
    month_window = Window.partitionBy("variant_id").orderBy("month")
    closing = F.sum(F.col("units_in") - F.col("units_out")).over(month_window)
    last_month = dated.select(F.max("month")).scalar()
    months = forward_fill_months(
        flows.withColumn("closing", closing), ["variant_id"], "month", last_month
    )
    has_movements = ~F.col("is_quiet")
    return months.select(
        "variant_id",
        F.col("month").alias("month_start"),
        coalesce_zero(F.when(has_movements, F.col("units_in"))).alias("units_in"),
        coalesce_zero(F.when(has_movements, F.col("units_out"))).alias("units_out"),
        F.col("closing").alias("closing_stock"),
    )


def month_end_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each variant's month-end stock, partitioned by month.

    Months without movements are forward-filled so that each month's rows sum to the total stock.
    `output_dir` must not already exist.
    """
    snapshot = monthly_snapshot(
        with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
    )
    return write_table(
        snapshot, output_dir or make_scratch_path(spark, "stock"), "month_start"
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods and their durations for each variant and branch.

    A period consists of consecutive days with a closing balance of zero or less. `restocked_date`
    is null for ongoing stockouts.
    """
    daily_changes = (
        with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
        .filter("moved_at IS NOT NULL")
        .groupBy(*STOCK_KEYS, F.to_date("moved_at").alias("day"))
        .agg(F.sum("signed_quantity").alias("change"))
    )
    # After aggregation, each window partition has one row per day regardless of movement volume.
    day_window = Window.partitionBy(*STOCK_KEYS).orderBy("day")
    balances = daily_changes.withColumns(
        {
            "balance": F.sum("change").over(day_window),
            "next_day": F.lead("day").over(day_window),
        }
    )
    # Gaps and islands: days in the same stockout share the same running count of in-stock days.
    runs = balances.withColumn("run", F.count_if(F.col("balance") > 0).over(day_window))
    return (
        runs.filter("balance <= 0")
        .groupBy(*STOCK_KEYS, "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max_by("next_day", "day").alias("restocked_date"),
            F.min("balance").cast(TOTAL).alias("lowest_balance"),
        )
        .selectExpr(
            *STOCK_KEYS,
            "start_date",
            "restocked_date",
            "datediff(restocked_date, start_date) AS days_out",
            "lowest_balance",
        )
    )
