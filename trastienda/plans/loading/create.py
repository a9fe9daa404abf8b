"""Create the warehouse's twenty tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.frames import empty_frame, union_all
from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import Table
from trastienda.schemas.stored import MOVEMENT_TYPES, PURCHASE_TABLES, WAREHOUSE_TABLES
from trastienda.session import run_concurrently
from trastienda.sources.filing import with_month
from trastienda.sources.scratch import make_scratch_path
from trastienda.sources.snapshot import build_movement_types
from trastienda.sources.warehouse import Warehouse, read_stored


def create_tables(
    warehouse: Warehouse,
    snapshot_dir: str | None = None,
    tables: Iterable[Table] = WAREHOUSE_TABLES.values(),
    with_orders: bool = False,
) -> Report:
    """Create any missing tables, either empty or seeded from a snapshot without validation.

    Purchase tables are seeded only if `with_orders` is set. Existing tables are left unchanged,
    so a rerun neither duplicates nor loses rows.
    """
    spark = warehouse.spark

    def get_initial_rows(table: Table) -> DataFrame:
        if table is MOVEMENT_TYPES:
            return build_movement_types(spark)
        if not snapshot_dir or table in PURCHASE_TABLES and not with_orders:
            return empty_frame(spark, table.schema)
        read_snapshot = partial(read_stored, spark, snapshot_dir)
        return with_month(read_snapshot(table), table, read_snapshot)

    missing = [table for table in tables if not warehouse.has(table)]
    with warehouse.transaction() as transaction:
        writes = [
            partial(transaction.replace, table, get_initial_rows(table))
            for table in missing
        ]
        written = dict(zip(missing, run_concurrently(spark, *writes)))
    return report(
        "create_warehouse", **{table.name: written[table].count for table in missing}
    )


def describe_tables(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Compute each table's `row_count` and `max_id` from its data files."""
    scans = {table.name: warehouse.read(table) for table in tables}
    ids = [
        scan.selectExpr(f"'{name}' AS table_name", "id") for name, scan in scans.items()
    ]
    # Add a placeholder row with a null id per table so that empty tables appear in the result.
    placeholders = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(scans))).alias("table_name")
    )
    return (
        union_all([*ids, placeholders])
        .groupBy("table_name")
        .agg(F.count("id").alias("row_count"), F.max("id").alias("max_id"))
    )


def create_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a warehouse from a snapshot and return statistics for the written tables."""
    warehouse = Warehouse(spark, output_dir or make_scratch_path(spark, "warehouse"))
    create_tables(warehouse, data_dir)
    return describe_tables(warehouse, WAREHOUSE_TABLES.values())
