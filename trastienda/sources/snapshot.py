"""Read snapshots: database exports with one Parquet dataset per warehouse table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.errors import InputError
from trastienda.functions.text import map_codes
from trastienda.operators.frames import empty_frame
from trastienda.schemas.codes import MOVEMENT_KINDS
from trastienda.schemas.model import Table
from trastienda.schemas.stored import (
    LOOKUP_TABLES,
    MOVEMENT_TYPES,
    PURCHASE_TABLES,
    COMBINED_LOOKUPS,
)
from trastienda.sources import files


def build_movement_types(spark: SparkSession) -> DataFrame:
    """Build the movement type table from its seven static rows."""
    structs = [F.struct(*map(F.lit, kind)) for kind in MOVEMENT_KINDS]
    types_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
    return types_df.toDF(*MOVEMENT_TYPES.columns).to(MOVEMENT_TYPES.schema)


def read_snapshot(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a snapshot table with its declared schema.

    Manually maintained lookup tables are read from one combined table, movement types are static,
    and purchase tables are empty if missing from the snapshot.
    """
    if table is MOVEMENT_TYPES:
        return build_movement_types(spark)
    if table in LOOKUP_TABLES:
        lookups_df = read_snapshot(spark, folder, COMBINED_LOOKUPS)
        return lookups_df.filter(f"tabla = '{table.name}'").selectExpr(*table.columns)
    path = files.join(folder, f"{table.snapshot_name}.parquet")
    if files.exists(spark, path):
        return spark.read.schema(table.schema).parquet(path)
    if table in PURCHASE_TABLES:
        return empty_frame(spark, table.schema)
    raise InputError(f"the table {path} doesn't exist")


def to_snapshot_table_name(table_name: Column) -> Column:
    """Map a warehouse table name to its name in a snapshot."""
    snapshot_names = {table.name: table.snapshot_name for table in PURCHASE_TABLES}
    return F.coalesce(map_codes(table_name, snapshot_names), table_name)
