"""Exact decimal arithmetic on prices, costs and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trastienda.schemas.codes import PERCENTAGE
from trastienda.schemas.model import MONEY, STAGED_AMOUNT, TOTAL


def round_money(amount: Column | str, as_type: DecimalType = STAGED_AMOUNT) -> Column:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2).cast(as_type)


def overflows(amount: Column, as_type: DecimalType) -> Column:
    """Check whether the rounded amount overflows the decimal type. Null input returns null."""
    limit = Decimal(10 ** (as_type.precision - as_type.scale))
    return F.abs(F.round(amount, as_type.scale)) >= limit


def fill_int(number: Column, default: int = 0) -> Column:
    """Cast to int, truncating toward zero, and replace nulls with `default`."""
    return F.coalesce(number.cast("int"), F.lit(default))


def line_subtotal(quantity: Column, unit_amount: Column | str) -> Column:
    """Multiply the quantity by the unit amount, which is rounded first, as on an invoice."""
    return quantity * round_money(unit_amount)


def discount_price(price: Column, kind: Column, value: Column) -> Column:
    """Apply a promotion to a price, rounding only the final result.

    Percentage discounts are not clamped. Any other kind subtracts a fixed amount and clamps the
    result at zero. Returns null if `price` or `value` is null.
    """
    reduced_price = price - value
    discounted_price = (
        F.when(kind == PERCENTAGE, price * (100 - value) * Decimal("0.01"))
        .when(reduced_price < 0, 0)
        .otherwise(reduced_price)
    )
    return round_money(discounted_price, TOTAL)


def estimate_cost(amount: Column, cost_ratio: Decimal) -> Column:
    """Estimate the cost as a fraction of the amount, rounded to two decimal places."""
    return round_money(amount * cost_ratio, MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
