"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.times import calendar_months_between


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], month_col: str, end_month: Column
) -> DataFrame:
    """Forward-fill missing months for each key, up to and including `end_month`.

    Filled rows are flagged with `is_quiet`. `df` must have at most one row per key and month, so
    each window partition is bounded by the number of months.
    """
    next_month = F.lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    gap_months = F.coalesce(
        calendar_months_between(month_col, "_following") - 1,
        calendar_months_between(month_col, end_month),
    )
    return (
        df.withColumn("_following", next_month)
        .withColumn("_quiet", gap_months)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_quiet")))
        .withColumns(
            {
                month_col: F.add_months(month_col, "_step"),
                "is_quiet": F.col("_step") > 0,
            }
        )
        .drop("_following", "_quiet", "_step")
    )
