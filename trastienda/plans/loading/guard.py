"""Shared load helpers: the result type, added foreign key checks and strict mode errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.errors import ConstraintViolation
from trastienda.operators.constraints import with_violation
from trastienda.plans.reporting import Report
from trastienda.schemas.model import Field, Table
from trastienda.schemas.stored import STORED_TABLES
from trastienda.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadResult:
    """The metrics of a completed load and the outcome of each row or document."""

    report: Report
    outcomes: DataFrame


def raise_on_violations(job: str, invalid_rows: DataFrame) -> None:
    """Raise `ConstraintViolation` with counts per `reason` if there are any invalid rows."""
    counts = dict(invalid_rows.groupBy("reason").count().collect())
    if counts:
        raise ConstraintViolation(
            f"{job} wrote nothing: {dict(sorted(counts.items()))}"
        )


def read_parent_tables(table: Table, warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.read(STORED_TABLES[name]) for name in table.parents}


def get_added_foreign_keys(table: Table, warehouse: Warehouse) -> Table:
    """Return a table definition with only the added foreign keys and no other constraints."""
    fk_fields = [field for field in warehouse.declared(table).fields if field.key_name]
    return table.with_fields(
        *(
            Field(fk.name, fk.type, parent=fk.parent, key_name=fk.key_name)
            for fk in fk_fields
        )
    )


def validate_added_foreign_keys(
    df: DataFrame, table: Table, warehouse: Warehouse, reason_col: str
) -> DataFrame:
    """Set `reason_col` to the key's name for rows that violate a foreign key added to the table."""
    fk_table = get_added_foreign_keys(table, warehouse)
    if not fk_table.fields:
        return df
    renamed = df.withColumnRenamed(reason_col, "_earlier")
    validated = with_violation(
        renamed, fk_table, read_parent_tables(fk_table, warehouse)
    )
    return validated.withColumn(reason_col, F.coalesce("violation", "_earlier")).select(
        *df.columns
    )
