"""Table-level jobs: full overwrites and checksums for change detection."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trastienda.functions.aggregates import total
from trastienda.functions.times import epoch_micros
from trastienda.operators.constraints import find_all_violations
from trastienda.operators.evolution import default_value
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import join_parent
from trastienda.plans.loading.guard import read_parent_tables, raise_on_violations
from trastienda.plans.reporting import Report, report
from trastienda.plans.upkeep.references import referring_fields
from trastienda.schemas.model import DATE, TEXT, TIME, Table
from trastienda.sources.cells import (
    ABSENT,
    RawInput,
    build_column_expressions,
    is_column_absent,
)
from trastienda.sources.filing import with_month
from trastienda.sources.jdbc import Database, scan_jdbc
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.warehouse import Warehouse


def compute_column_checksums(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and value sum of each column, for change detection.

    Strings are summed by length, and dates and timestamps as whole seconds since the Unix epoch.
    """

    def to_numeric(field: StructField) -> Column:
        value = F.col(field.name)
        if field.dataType in (DATE, TIME):
            value = F.floor(
                epoch_micros(value.cast(TIME)).cast("decimal(20, 0)") / 10**6
            )
        return (F.length(value) if field.dataType == TEXT else value).cast(
            "decimal(28, 2)"
        )

    checksum_exprs = [
        F.struct(
            F.lit(field.name),
            F.count("*"),
            F.count(field.name),
            total(to_numeric(field)),
        )
        for field in df.schema
    ]
    checksums_df = df.agg(F.array(*checksum_exprs).alias("figures")).select(
        F.inline("figures")
    )
    return checksums_df.toDF("column_name", "row_count", "filled", "value_sum")


def read_table_input(
    table: Table, input_path: str, warehouse: Warehouse, now: datetime | None = None
) -> RawInput:
    """Read input rows for a table, filling omitted non-required columns with their defaults."""
    table_def, now = warehouse.declared(table), now or datetime.now()
    source = read_raw(warehouse.spark, input_path, _to_input_schema(table_def))
    fill_exprs = {
        name: F.coalesce(
            name,
            F.when(
                is_column_absent(source.rows, name), default_value(table_def[name], now)
            ),
        )
        for name in table_def.columns
    }
    return replace(source, rows=source.rows.withColumns(fill_exprs).drop(ABSENT))


def replace_lookup_table(
    input_path: str, table: Table, warehouse: Warehouse, now: datetime | None = None
) -> Report:
    """Overwrite a manually maintained lookup table with a file's rows, including their ids.

    Nothing is written if any row violates a constraint. Non-required columns may be omitted and
    take their defaults. The file must not drop a row that is still referenced, including by a
    purchase order or through a foreign key added later.
    """
    source = read_table_input(table, input_path, warehouse, now)
    table_def = warehouse.declared(table)
    incoming_df = source.rows
    references = referring_fields([table], warehouse)
    parents = read_parent_tables(table_def, warehouse) | {table.name: incoming_df}
    violations = [
        find_all_violations(incoming_df, table_def, parents),
        source.unreadable,
    ]
    dropped_df = warehouse.read(table).join(incoming_df, "id", "left_anti")
    with warehouse.transaction() as transaction:
        if not dropped_df.isEmpty():
            transaction.depend_on(references)
            violations += [
                join_parent(
                    warehouse.read(child), dropped_df, field.name, "left_semi"
                ).selectExpr(f"'in_use:{child.name}.{field.name}' AS reason")
                for child in references.keys() - {table}
                for field in references[child]
            ]
        raise_on_violations(
            "replace_list", union_all(df for df in violations if df is not None)
        )
        written = transaction.replace(table, incoming_df)
    return report("replace_list", rows=written.count)


def import_table(database: Database, table: Table, warehouse: Warehouse) -> Report:
    """Overwrite a table from the database table of the same name, without checking constraints.

    Imported headers may have different dates, so their lines are repartitioned in the same commit.
    """
    source_df = scan_jdbc(warehouse.spark, database, table.name, ["*"])
    input_schema = _to_input_schema(warehouse.declared(table))
    df = source_df.selectExpr(
        *build_column_expressions(source_df, input_schema, table.name).values()
    )
    with warehouse.transaction() as transaction:
        written = transaction.replace(table, df)
        for child, fields in referring_fields([table], warehouse).items():
            if any(field.cascades for field in fields):
                repartitioned_df = with_month(
                    warehouse.read(child), child, lambda _: written.rows
                )
                transaction.replace(child, repartitioned_df)
    return report("import_table", rows=written.count)


def _to_input_schema(table: Table) -> Table:
    """Return the table's schema for external input, where only required columns must be present."""
    return Table(
        table.name,
        *(replace(field, optional=not field.required) for field in table.fields),
    )
