"""Casts from raw string columns to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

_FULL_DATE_PATTERN = r"\A\s*\d{4}-\d\d-\d\d([ T]\d\d:\d\d.*)?\s*\z"


def cast_text(text: Column, as_type: DataType) -> Column:
    """Cast a string column to `as_type`, returning null for invalid values.

    Integer types accept forms such as `3.0` or `1.2E+7`, common in exports of nullable IDs, but
    not `3.5`. Dates must be complete, since Spark would otherwise parse `2024` as 1 January.
    """
    if isinstance(as_type, IntegralType):
        decimal_value = text.try_cast("decimal(38,18)")
        int_value = F.when(
            decimal_value == F.floor(decimal_value), decimal_value.try_cast(as_type)
        )
        is_int_notation = ~(
            text.contains(".") | text.contains("E") | text.contains("e")
        )
        return F.when(is_int_notation, text.try_cast(as_type)).otherwise(int_value)
    if isinstance(as_type, DateType):
        return F.when(text.rlike(_FULL_DATE_PATTERN), text.try_cast(as_type))
    return text.try_cast(as_type)
