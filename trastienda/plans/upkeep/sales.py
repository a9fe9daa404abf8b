"""Maintenance jobs for stored sales: surrogate keys, deduplication and timestamp corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero
from trastienda.functions.times import month_start, shift_time
from trastienda.operators.keys import assign_consecutive_ids, get_max_id
from trastienda.operators.lookups import lookup
from trastienda.plans.reporting import Report, report
from trastienda.plans.upkeep.deletion import cascade_delete
from trastienda.schemas.model import COUNT
from trastienda.schemas.raw import POS_EXPORT
from trastienda.schemas.stored import SALE_HEADERS, SALE_LINES
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse


def _get_min_id_per_ticket(headers: DataFrame) -> DataFrame:
    """Return the minimum id and row count for each stored ticket number."""
    return (
        headers.filter("ticket_nro IS NOT NULL")
        .groupBy("ticket_nro")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every existing or incoming ticket number to a warehouse id.

    Existing tickets map to their lowest id. New tickets get consecutive ids after the current
    maximum, in ticket number order, for consumers that need a gapless sequence.
    """
    tables = Tables(spark, data_dir)
    headers = tables.read(SALE_HEADERS)
    existing_df = _get_min_id_per_ticket(headers)
    incoming_df = tables.read(POS_EXPORT).select("ticket_nro").dropna().distinct()
    new_df = materialize(incoming_df.join(existing_df, "ticket_nro", "left_anti"))
    numbered_df = assign_consecutive_ids(new_df, ["ticket_nro"], get_max_id(headers))
    return existing_df.selectExpr(
        "ticket_nro", "first_id AS sale_id", "false AS is_new"
    ).unionByName(
        numbered_df.selectExpr("ticket_nro", "id AS sale_id", "true AS is_new")
    )


def find_duplicate_headers(headers: DataFrame) -> DataFrame:
    """Return the ids of headers whose ticket number also exists under a lower id."""
    duplicates_df = lookup(
        headers,
        _get_min_id_per_ticket(headers).filter("copies > 1"),
        "ticket_nro",
        "inner",
    )
    return duplicates_df.filter("id > first_id").select("id")


def delete_duplicate_sales(warehouse: Warehouse) -> Report:
    """Delete duplicate headers created by a repeated load, and their lines, in a single commit."""
    duplicate_ids = materialize(find_duplicate_headers(warehouse.read(SALE_HEADERS)))
    with warehouse.transaction() as transaction:
        metrics = cascade_delete(SALE_LINES, duplicate_ids, warehouse, transaction)
    return report("delete_reloaded_sales", **metrics)


def delete_reloaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded sales in a trial warehouse and return one row per remaining sale."""
    warehouse = Tables(spark, data_dir).trial_warehouse()
    delete_duplicate_sales(warehouse)
    headers = warehouse.read(SALE_HEADERS).withColumn("sale_id", F.col("id"))
    line_totals = (
        warehouse.read(SALE_LINES)
        .groupBy(F.col("venta_id").alias("sale_id"))
        .agg(F.count("*").alias("line_count"), F.sum("subtotal").alias("line_amount"))
    )
    return headers.join(line_totals, "sale_id", "full").select(
        "sale_id",
        F.isnotnull("id").alias("has_header"),
        "ticket_nro",
        F.col("total_venta").alias("total"),
        coalesce_zero("line_count", COUNT).alias("line_count"),
        coalesce_zero("line_amount").alias("line_amount"),
    )


def shift_sale_times(
    spark: SparkSession, data_dir: str, days: int = 1, minutes: int = -180
) -> DataFrame:
    """Compute each sale's timestamp corrected for a POS clock offset.

    `changes_month` flags sales that move to another month and would affect monthly totals.
    """
    shifted_at = shift_time(F.col("fecha_hora"), days, minutes)
    headers = Tables(spark, data_dir).read(SALE_HEADERS)
    return headers.select(
        F.col("id").alias("sale_id"),
        shifted_at.alias("shifted_at"),
        F.to_date(shifted_at).alias("shifted_date"),
        (month_start(shifted_at) != month_start("fecha_hora")).alias("changes_month"),
    )
