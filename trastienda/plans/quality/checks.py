"""Validate whole tables against their declared constraints. An empty result means no violations.

A raw row with an unparseable value is reported by every check that reads its input. Its
`column_name` holds the reason, such as `unreadable:cantidad`.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.money import round_money
from trastienda.functions.rules import any_of
from trastienda.operators.constraints import (
    ViolationConditions,
    find_all_violations,
    find_dangling_references,
    explode_violations,
    null_faults,
    find_duplicate_values,
    rule_faults,
    size_faults,
)
from trastienda.operators.frames import union_all
from trastienda.schemas.model import Table
from trastienda.schemas.raw import SHEETS
from trastienda.schemas.stored import (
    CUSTOMERS,
    LOOKUP_TABLES,
    PURCHASE_TABLES,
    PRODUCTS,
    SALE_HEADERS,
    COMBINED_LOOKUPS,
    WAREHOUSE_TABLES,
)
from trastienda.sizing import bounded_tasks
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

_UNREADABLE_COLUMNS = ("reason AS column_name", "seq")
# Key-only rows compress so well that they take over ten times their shuffle size in task memory.
_KEY_MEGABYTES_PER_TASK = 16


def _stacked_lookup_violations(
    check: Callable[[Table], ViolationConditions],
) -> dict[str, Column]:
    """Merge each lookup table's violation conditions into conditions on the combined table."""
    conditions_by_column = defaultdict(list)
    for table in LOOKUP_TABLES:
        for column, condition in check(table).items():
            conditions_by_column[column].append(
                (F.col("tabla") == table.name) & condition
            )
    return {
        column: any_of(conditions)
        for column, conditions in conditions_by_column.items()
    }


def _find_violations(
    tables: Tables,
    tables_to_check: Sequence[Table],
    check: Callable[[Table], ViolationConditions],
    lookup_conditions: ViolationConditions,
) -> DataFrame:
    def check_table(table: Table, conditions: ViolationConditions) -> DataFrame:
        source = tables.inspect(table)
        violations = source.with_unreadable(
            explode_violations(source.rows, conditions), *_UNREADABLE_COLUMNS
        )
        return violations.selectExpr(
            f"'{table.name}' AS table_name", "column_name", f"{table.key} AS row_key"
        )

    table_violations = [
        check_table(table, conditions)
        for table in tables_to_check
        if (conditions := check(table))
    ]
    lookup_violations = explode_violations(
        tables.read(COMBINED_LOOKUPS), lookup_conditions
    )
    return union_all(
        [
            *table_violations,
            lookup_violations.selectExpr(
                "tabla AS table_name", "column_name", "id AS row_key"
            ),
        ]
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in columns the warehouse requires, across raw inputs and lookup tables.

    Returns one row per null value, checked before any cleaning. Empty strings are not nulls.
    """
    lookup_conditions = _stacked_lookup_violations(
        lambda table: null_faults(table.without("id", "nombre"))
    )
    lookup_conditions["nombre"] = F.isnull("nombre")
    return _find_violations(
        Tables(spark, data_dir), SHEETS, null_faults, lookup_conditions
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative amounts, unknown statuses, invalid colour codes and reversed date ranges.

    Returns one row per invalid value, checked as is. Nulls are left to `check_required_values`.
    """
    tables_to_check = (*SHEETS, SALE_HEADERS, CUSTOMERS)
    lookup_conditions = _stacked_lookup_violations(rule_faults)
    return _find_violations(
        Tables(spark, data_dir), tables_to_check, rule_faults, lookup_conditions
    )


def _run_key_checks(violations: DataFrame, scans: Iterable[DataFrame]) -> DataFrame:
    """Materialize checks that group or join all keys of `scans`, limiting the data per task."""
    with bounded_tasks(*scans, megabytes=_KEY_MEGABYTES_PER_TASK):
        return materialize(violations)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate values in columns with a unique constraint.

    Stored DNIs (national ids) and SKUs are skipped: they are upsert keys, so they stay unique.
    """
    tables, scans = Tables(spark, data_dir), []

    def check_table(table: Table, unique_columns: Sequence[str]) -> DataFrame:
        source = tables.inspect(table)
        scans.append(source.rows)
        duplicates = find_duplicate_values(source.rows, table.key, unique_columns)
        violations = source.with_unreadable(
            duplicates, "reason AS column_name", "seq AS first_row_key"
        )
        return violations.selectExpr(f"'{table.name}' AS table_name", "*")

    all_violations = union_all(
        check_table(table, unique_columns)
        for table in (
            *SHEETS,
            CUSTOMERS.without("dni"),
            PRODUCTS,
            SALE_HEADERS,
            *LOOKUP_TABLES,
        )
        if (
            unique_columns := [
                field.name for field in table.without("id").fields if field.unique
            ]
        )
    )
    return _run_key_checks(all_violations, scans)


def _read_stored_tables(
    tables: Tables,
) -> tuple[dict[str, DataFrame], dict[str, Table]]:
    """Return DataFrames and schemas by table name, including columns and keys added later."""
    warehouse = Warehouse(tables.spark, tables.folder)
    return (
        {name: tables.read(table) for name, table in WAREHOUSE_TABLES.items()},
        {name: warehouse.declared(table) for name, table in WAREHOUSE_TABLES.items()},
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, with_orders: bool = False
) -> DataFrame:
    """Report foreign keys in the warehouse that have no matching parent row.

    Copying tables one at a time can break referential integrity, so reports drop or misattribute
    sales. Returns one row per dangling reference. Set `with_orders` to include purchase orders.
    """
    table_dfs, schemas = _read_stored_tables(Tables(spark, data_dir))
    skipped_tables = [] if with_orders else [table.name for table in PURCHASE_TABLES]
    dangling_references = union_all(
        find_dangling_references(table_dfs[name], table, table_dfs).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, table in schemas.items()
        if table.parents and name not in skipped_tables
    )
    return _run_key_checks(dangling_references, table_dfs.values())


def find_oversized_values(rows: DataFrame, table: Table) -> DataFrame:
    """Find raw values that exceed their warehouse column's limit, with their length or amount."""
    lengths = {
        field.name: F.length(field.name) for field in table.fields if field.max_length
    }
    amounts = {
        field.name: round_money(field.name) for field in table.fields if field.stored_as
    }
    conditions = size_faults(table)

    def get_violation_size(sizes: dict[str, Column], data_type: str) -> Column:
        cases = [
            F.when(F.col("column_name") == name, size) for name, size in sizes.items()
        ]
        return F.coalesce(*cases, F.lit(None).cast(data_type))

    return explode_violations(
        rows, {name: conditions[name] for name in (*lengths, *amounts)}
    ).select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        "seq",
        get_violation_size(lengths, "int").alias("text_length"),
        get_violation_size(amounts, "decimal(18,2)").alias("amount"),
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw strings that are too long, and amounts that are too large, to be stored.

    Returns one row per oversized value, with the length in code points or the rounded amount.
    """
    tables = Tables(spark, data_dir)

    def check_table(table: Table) -> DataFrame:
        source = tables.inspect(table)
        table_name_expr = f"'{table.name}' AS table_name"
        return source.with_unreadable(
            find_oversized_values(source.rows, table),
            table_name_expr,
            *_UNREADABLE_COLUMNS,
        )

    return union_all(map(check_table, SHEETS))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every constraint on all twenty tables, e.g. after a migration."""
    table_dfs, schemas = _read_stored_tables(Tables(spark, data_dir))
    violations = union_all(
        find_all_violations(table_dfs[name], table, table_dfs).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, table in schemas.items()
    )
    counts = violations.groupBy("table_name", "reason").agg(
        F.count("*").alias("violations"), F.min("row_key").alias("first_row_key")
    )
    return _run_key_checks(counts, table_dfs.values())
