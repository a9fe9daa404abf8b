"""Schema alignment for incoming batches, and additive schema evolution."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.schemas.model import TIME, LoadTimeDefault, Field, Table


def apply_defaults(batch: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Conform a batch to the table's schema.

    Missing columns are filled with their default, or null if they have none. Existing columns
    keep their values, including explicit nulls. `load_time` is passed in so that reruns are
    reproducible.
    """
    return add_missing_columns(batch, table, load_time).to(table.schema)


def add_missing_columns(
    batch: DataFrame, table: Table, load_time: datetime
) -> DataFrame:
    """Add any table columns missing from the batch, preserving all existing columns."""
    missing_fields = [
        field for field in table.fields if field.name not in batch.columns
    ]
    return batch.withColumns(
        {field.name: default_value(field, load_time) for field in missing_fields}
    )


def default_value(field: Field, load_time: datetime) -> Column:
    if isinstance(field.default, LoadTimeDefault):
        return F.lit(load_time.isoformat()).cast(TIME).cast(field.type)
    return F.lit(field.default).cast(field.type)


def add_column(table: Table, field: Field) -> Table:
    """Return the table with a new column, which reads as null from previously written files."""
    if field.name in table.columns:
        raise ValueError(f"{table.name} already has a column {field.name}")
    if field.required:
        raise ValueError(
            f"{field.name} can't be required: the stored rows have no value for it"
        )
    return table.with_fields(*table.fields, field)
