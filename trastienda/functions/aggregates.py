"""Aggregate expressions. All use partial aggregation, so skewed groups aren't shuffled in full."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from trastienda.schemas.model import STAGED_AMOUNT, TOTAL


def first_non_null(column: str, order_by: str) -> Column:
    """Return the group's first non-null value by `order_by`, regardless of partitioning."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col(order_by)))


def total(
    column: Column | str, where: Column | None = None, as_type: DataType = TOTAL
) -> Column:
    """Sum `column` over the rows matching `where`, returning 0 if there are none."""
    if where is not None:
        column = F.when(where, F.col(column) if isinstance(column, str) else column)
    return coalesce_zero(F.sum(column), as_type)


def coalesce_zero(column: Column | str, as_type: DataType = TOTAL) -> Column:
    return F.coalesce(column, F.lit(0)).cast(as_type)


def mean_money(amount: Column | str) -> Column:
    """Return the mean of the non-null amounts rounded to cents, or null if there are none.

    Ties round away from zero. Uses integer division because rounding the result of `avg` would
    round twice, which can be off by a cent for large groups.
    """
    amount_sum, count = F.sum(amount), F.count(amount)
    cents = F.when(
        count > 0, F.call_function("div", F.abs(amount_sum) * 200 + count, count * 2)
    )
    return (F.when(amount_sum < 0, -cents).otherwise(cents) * Decimal("0.01")).cast(
        STAGED_AMOUNT
    )
