"""Add columns and foreign keys to an existing table, and append rows validated against them."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trastienda.errors import InputError
from trastienda.operators.constraints import (
    foreign_key_violation_reason,
    with_violation,
)
from trastienda.operators.evolution import add_missing_columns
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import join_parent, lookup
from trastienda.operators.ranges import build_range_filter
from trastienda.plans.loading.guard import get_added_foreign_keys, raise_on_violations
from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import ID, Field, Table
from trastienda.schemas.stored import WAREHOUSE_TABLES
from trastienda.sources.filing import BUCKET, MONTH, with_month
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.warehouse import Warehouse

_COLUMN_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
# Internal columns that the warehouse and its loads add to a table.
_RESERVED_COLUMNS = (MONTH, BUCKET, "patch", "reason", "violation")


def append_with_new_column(
    warehouse: Warehouse, table: Table, field: Field, df: DataFrame
) -> DataFrame:
    """Add a nullable column to a table, append rows that include it, and return the full table.

    No existing files are rewritten, so the cost is independent of table size.
    """
    with warehouse.transaction() as transaction:
        transaction.add_column(table, field)
        transaction.append(table, df)
    return warehouse.read(table)


def add_keyed_column(warehouse: Warehouse, table: Table, field: Field) -> Report:
    """Add a nullable column and its foreign key in a single commit.

    The key is named `field.key_name` and references `field.parent`. All subsequent loads, audits,
    deletions and merges respect it. The operation is idempotent and rewrites no files. If the
    column already exists, only the key is added, provided that no existing value violates it.
    """
    table_def = warehouse.declared(table)
    existing_field = table_def[field.name] if field.name in table_def.columns else None
    _validate_new_column(field, table_def, existing_field)
    if existing_field and existing_field.key_name:
        return report("add_column", column_added=False, key_added=False)

    parent = WAREHOUSE_TABLES[field.parent]
    with warehouse.transaction() as transaction:
        if existing_field:
            non_null_df = warehouse.read(table).filter(F.isnotnull(field.name))
            orphans_df = join_parent(
                non_null_df, warehouse.read(parent), field.name, "left_anti"
            )
            reason = F.lit(foreign_key_violation_reason(field)).alias("reason")
            raise_on_violations("add_column", orphans_df.select(reason))
            transaction.depend_on([parent])
        else:
            transaction.add_column(table, field)
        transaction.add_foreign_key(table, field.name, field.key_name, parent)
    return report("add_column", column_added=not existing_field, key_added=True)


def _validate_new_column(
    field: Field, table: Table, existing_field: Field | None
) -> None:
    for name in (field.name, field.key_name or ""):
        if not _COLUMN_NAME_PATTERN.fullmatch(name) or name in _RESERVED_COLUMNS:
            raise InputError(f"{name!r} can't be the name of a column or key")
    if field.parent not in WAREHOUSE_TABLES or not isinstance(field.type, IntegralType):
        raise InputError(
            f"{field.name} must hold whole numbers that are a warehouse table's ids"
        )
    if any(
        other.key_name == field.key_name for other in table.without(field.name).fields
    ):
        raise InputError(f"{table.name} already has a key {field.key_name}")
    if existing_field and not (
        existing_field.type == field.type
        and existing_field.parent in (None, field.parent)
        and existing_field.key_name in (None, field.key_name)
    ):
        raise InputError(
            f"{table.name} already has {field.name}, with another type or key"
        )


def append_rows(
    batches: Mapping[Table, DataFrame],
    staging: Staging,
    warehouse: Warehouse,
    strict: bool = False,
    added_keys_only: bool = False,
) -> Report:
    """Append rows with preassigned ids, validating them against the warehouse's constraints.

    Invalid rows are quarantined in `append_<table>`. Violations of an added foreign key also record
    the key name in `broken_key` and the value in `missing_id`. In strict mode, any violation aborts
    the write instead. Rows whose id already exists are skipped, so reruns are idempotent. All tables
    are updated in one commit, and rows may reference valid rows of an earlier table in `batches`.

    Args:
        added_keys_only: Validate only the added foreign keys and assume the declared constraints
            were already checked, e.g. for rows from a snapshot.
    """
    transaction = warehouse.transaction()
    validated_dfs = {}

    def get_valid_rows(table: Table) -> DataFrame:
        return validated_dfs[table].filter("reason IS NULL")

    def read_with_pending(table: Table) -> DataFrame:
        return union_all(
            [
                warehouse.read(table),
                *([get_valid_rows(table)] if table in validated_dfs else []),
            ]
        )

    for table, df in batches.items():
        table_def = warehouse.declared(table)
        added_keys = get_added_foreign_keys(table, warehouse)
        df = materialize(
            add_missing_columns(df, table_def, transaction.now).select(
                *table_def.columns
            )
        )
        existing_df = warehouse.read(table).filter(build_range_filter(df, "id")("id"))
        new_df = join_parent(df, existing_df, "id", "left_anti")
        flagged_df = _with_rejection_reason(
            new_df, added_keys if added_keys_only else table_def, read_with_pending
        )
        validated_dfs[table] = materialize(
            _with_foreign_key_violation(flagged_df, added_keys)
        )
    if strict:
        reasons = union_all(df.select("reason") for df in validated_dfs.values())
        raise_on_violations("append_rows", reasons.dropna())

    metrics = {}
    with transaction:
        for table in batches:
            written = transaction.append(
                table, with_month(get_valid_rows(table), table, read_with_pending)
            )
            rejected = staging.quarantine(f"append_{table.name}", validated_dfs[table])
            metrics[table.name] = {"appended": written.count, "rejected": rejected}
    return report("append_rows", **metrics)


def _with_rejection_reason(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add each new row's first violation as `reason`. All rows that share a unique key are flagged."""
    parents = {name: read_table(WAREHOUSE_TABLES[name]) for name in table.parents}
    flagged_df = with_violation(df, table, parents).withColumnRenamed(
        "violation", "reason"
    )
    for name in (field.name for field in table.fields if field.unique):
        new_values = df.select(name).dropna()
        existing_values = (
            read_table(WAREHOUSE_TABLES[table.name])
            .select(name)
            .join(new_values, name, "left_semi")
        )
        counts = (
            new_values.union(existing_values)
            .groupBy(name)
            .agg(F.count("*").alias("_holders"))
        )
        reason = F.coalesce(
            "reason", F.when(F.isnotnull("_holders"), f"repeated:{name}")
        )
        flagged_df = lookup(flagged_df, counts.filter("_holders > 1"), name)
        flagged_df = flagged_df.withColumn("reason", reason).drop("_holders")
    return flagged_df


def _with_foreign_key_violation(df: DataFrame, foreign_keys: Table) -> DataFrame:
    key_name = F.lit(None).cast("string")
    missing_id = F.lit(None).cast(ID)
    for field in foreign_keys.fields:
        is_violated = F.col("reason") == foreign_key_violation_reason(field)
        key_name = F.when(is_violated, field.key_name).otherwise(key_name)
        missing_id = F.when(is_violated, F.col(field.name)).otherwise(missing_id)
    return df.withColumns({"broken_key": key_name, "missing_id": missing_id})
