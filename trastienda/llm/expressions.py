"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.corpus import temp_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def find_positions(
    array: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based positions where `predicate(element, position)` is true."""
    return F.array_compact(F.transform(array, lambda x, i: F.when(predicate(x, i), i)))


def array_sum(array: Column, data_type: str = "long") -> Column:
    return F.aggregate(array, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
