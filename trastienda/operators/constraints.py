"""Queries that validate a table's declared constraints.

A violation condition is true for rows that violate a constraint. Conditions are keyed by the
column they check. As in SQL, nulls pass every constraint except `required`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trastienda.functions.money import overflows
from trastienda.functions.rules import any_of, first_matching_label
from trastienda.functions.text import map_codes
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import join_parent
from trastienda.schemas.model import Field, Table

ViolationConditions = Mapping[str, Column]


def null_faults(table: Table) -> ViolationConditions:
    return {
        field.name: F.isnull(field.name) for field in table.fields if field.required
    }


def rule_faults(table: Table) -> ViolationConditions:
    """Return violation conditions for range, allowed-value, pattern and date-order rules."""
    return {
        field.name: ~field.rule(F.col(field.name))
        for field in table.fields
        if field.rule
    }


def size_faults(table: Table) -> ViolationConditions:
    """Return violation conditions for string length limits and decimal overflow."""
    conditions = {}
    for field in table.fields:
        if field.max_length:
            conditions[field.name] = F.length(field.name) > field.max_length
        elif isinstance(field.type, DecimalType):
            conditions[field.name] = overflows(
                F.col(field.name), field.stored_as or field.type
            )
    return conditions


def _row_violation_conditions(table: Table) -> dict[str, Column]:
    """Return all row-level violation conditions, keyed by reason, e.g. `missing:dni`."""
    checks = {"missing": null_faults, "oversized": size_faults, "invalid": rule_faults}
    return {
        f"{category}:{column}": condition
        for category, check in checks.items()
        for column, condition in check(table).items()
    }


def foreign_key_violation_reason(field: Field) -> str:
    """Return the reason for a foreign key violation, using the constraint name if there is one."""
    return f"broken:{field.key_name}" if field.key_name else f"unknown:{field.name}"


def explode_violations(
    df: DataFrame, conditions: ViolationConditions, output_col: str = "column_name"
) -> DataFrame:
    """Return one row per violation, with the condition's key in `output_col`, in a single pass."""
    violations = F.array(
        *(F.when(condition, key) for key, condition in conditions.items())
    )
    invalid_df = df.filter(any_of(conditions.values()))
    return invalid_df.withColumn(output_col, F.explode(violations)).filter(
        F.isnotnull(output_col)
    )


def find_duplicate_values(
    df: DataFrame, row_key: str, columns: Sequence[str]
) -> DataFrame:
    """Find duplicate non-null values in each of `columns`.

    Returns column_name, key_value, row_count and first_row_key.
    """
    return union_all(
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("row_count"), F.min(row_key).alias("first_row_key"))
        .filter("row_count > 1")
        .select(
            F.lit(column).alias("column_name"),
            F.col("key_value").cast("string"),
            "row_count",
            "first_row_key",
        )
        for column in columns
    )


def find_dangling_references(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find non-null foreign keys with no matching parent row. `parents` is keyed by table name.

    Returns column_name, row_key and missing_id. Each foreign key is joined separately, so a large
    parent table only causes a shuffle for that column.
    """
    return union_all(
        join_parent(
            df.filter(F.isnotnull(field.name)),
            parents[field.parent],
            field.name,
            "left_anti",
        ).selectExpr(
            f"'{field.name}' AS column_name",
            f"{table.key} AS row_key",
            f"CAST({field.name} AS BIGINT) AS missing_id",
        )
        for field in table.fields
        if field.parent
    )


def find_all_violations(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a `row_key` and `reason` for every violation, formatted as in `with_violation`.

    A duplicate value is reported once, against the first row that contains it.
    """
    unique_cols = [field.name for field in table.fields if field.unique]
    violations = [
        explode_violations(df, _row_violation_conditions(table), "reason").selectExpr(
            f"{table.key} AS row_key", "reason"
        ),
        find_duplicate_values(df, table.key, unique_cols).selectExpr(
            "first_row_key AS row_key", "'repeated:' || column_name AS reason"
        ),
    ]
    if table.parents:
        reasons = {
            field.name: foreign_key_violation_reason(field)
            for field in table.fields
            if field.parent
        }
        reason = map_codes(F.col("column_name"), reasons).alias("reason")
        violations.append(
            find_dangling_references(df, table, parents).select("row_key", reason)
        )
    return union_all(violations)


def with_violation(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `violation` column with the first `table` constraint each row violates, or null.

    Values look like `missing:dni` or `unknown:empleado_id`. Only columns present in `df` are
    validated, and foreign keys are checked only against the tables in `parents`.
    """
    projected_table = table.without(*set(table.columns) - set(df.columns))
    conditions = _row_violation_conditions(projected_table)
    joined_df = df
    for field in projected_table.fields:
        if field.parent in parents:
            parent_id_col = f"_found_{field.name}"
            joined_df = join_parent(
                joined_df, parents[field.parent], field.name, **{parent_id_col: "id"}
            )
            conditions[foreign_key_violation_reason(field)] = F.isnotnull(
                field.name
            ) & F.isnull(parent_id_col)
    return joined_df.select(
        *df.columns, first_matching_label(conditions).alias("violation")
    )
