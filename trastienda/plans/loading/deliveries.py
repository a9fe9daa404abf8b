"""Receive pending purchase orders line by line as branches report their delivery dates."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.rules import all_not_null, first_matching_label
from trastienda.operators.lookups import join_parent, lookup
from trastienda.operators.ranges import build_range_filter
from trastienda.plans.loading.order_book import apply_status_updates
from trastienda.plans.loading.posting import (
    arrivals,
    awaited_lines,
    choose_branch,
    post,
)
from trastienda.plans.reporting import Report, report
from trastienda.plans.retail.lead_times import dedupe_orders
from trastienda.schemas.codes import PENDING, PURCHASE, RECEIVED
from trastienda.schemas.stored import (
    PURCHASE_HEADERS,
    PURCHASE_LINES,
    RECEIPTS,
    STOCK_MOVEMENTS,
)
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

_RECORD_DATES_JOB = "record_delivery_dates"
_RECEIVE_DELIVERIES_JOB = "receive_deliveries"


def get_open_orders(warehouse: Warehouse) -> DataFrame:
    """Return the `id`s of pending orders, excluding duplicates of an earlier order number."""
    headers = warehouse.read(PURCHASE_HEADERS).select(
        "id", "orden_compra_nro", "estado_pedido"
    )
    return dedupe_orders(headers).filter(F.col("estado_pedido") == PENDING).select("id")


def record_delivery_dates(
    updates: DataFrame, staging: Staging, warehouse: Warehouse
) -> Report:
    """Update `fecha_entrega` for each `line_id`, using the valid row with the highest `seq`.

    An update is quarantined if it is incomplete, references an unknown line, or changes the date
    of a line that was already received. Only month partitions with a changed date are rewritten.
    """
    updates = materialize(updates.select("seq", "line_id", "fecha_entrega"))
    in_id_range = build_range_filter(updates, "line_id")
    lines = warehouse.read(PURCHASE_LINES).filter(in_id_range("id"))
    receipts = warehouse.read(RECEIPTS).filter(in_id_range("linea_id"))
    joined = join_parent(
        updates, lines, "line_id", order_id="compra_id", stored="fecha_entrega"
    )
    joined = lookup(
        joined, receipts.selectExpr("linea_id AS line_id", "fecha_recepcion"), "line_id"
    )
    is_changed = ~F.col("fecha_entrega").eqNullSafe(F.col("stored"))
    reasons = {
        "missing_data": ~all_not_null("line_id", "fecha_entrega"),
        "unknown_line": F.isnull("order_id"),
        "already_received": is_changed & F.isnotnull("fecha_recepcion"),
    }
    validated = materialize(joined.withColumn("reason", first_matching_label(reasons)))
    changed_dates = (
        validated.filter("reason IS NULL")
        .groupBy(F.col("line_id").alias("id"), "stored")
        .agg(F.max_by("fecha_entrega", "seq").alias("fecha_entrega"))
        .filter(is_changed)
    )

    def filter_changed_lines(df: DataFrame) -> DataFrame:
        return join_parent(df, changed_dates, "id", "left_semi")

    def update_dates(df: DataFrame) -> DataFrame:
        with_updates = join_parent(df, changed_dates, "id", reported="fecha_entrega")
        return with_updates.withColumn(
            "fecha_entrega", F.coalesce("reported", "fecha_entrega")
        )

    with warehouse.transaction() as transaction:
        updated, rejected = run_concurrently(
            warehouse.spark,
            lambda: transaction.rewrite(
                PURCHASE_LINES, filter_changed_lines, update_dates
            ),
            lambda: staging.quarantine(_RECORD_DATES_JOB, validated),
        )
    return report(_RECORD_DATES_JOB, dated=updated, rejected=rejected)


def receive_deliveries(cut_off: date, staging: Staging, warehouse: Warehouse) -> Report:
    """Post open orders' outstanding lines delivered by `cut_off`, and close completed orders.

    A line is outstanding if it has no receipt, regardless of earlier cut-offs, so late-arriving
    delivery dates are picked up by the next run. A line that can't be posted is quarantined but
    still counts as received. Stock movements and status updates are committed atomically.
    """
    outstanding, branch = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            awaited_lines(materialize(get_open_orders(warehouse)), warehouse)
        ),
        lambda: choose_branch(warehouse),
    )
    is_delivered = (F.col("fecha_entrega") <= cut_off).eqNullSafe(True)
    delivered = arrivals(outstanding.filter(is_delivered), branch, F.lit(cut_off))
    completed_orders = (
        outstanding.groupBy(F.col("compra_id").alias("id"))
        .agg(F.when(F.bool_and(is_delivered), RECEIVED).alias("new_status"))
        .filter("new_status IS NOT NULL")
    )
    with warehouse.transaction(datetime.combine(cut_off, time())) as transaction:
        closed, posted = run_concurrently(
            warehouse.spark,
            lambda: apply_status_updates(completed_orders, transaction),
            lambda: post(
                _RECEIVE_DELIVERIES_JOB, delivered, staging, warehouse, transaction
            ),
        )
    return report(_RECEIVE_DELIVERIES_JOB, closed=closed, **posted.report)


def get_delivery_states(order_ids: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each order line's outcome (`awaited`, `rejected` or `posted`) and stock movement."""
    headers = warehouse.read(PURCHASE_HEADERS).join(order_ids, "id", "left_semi")
    lines = warehouse.read(PURCHASE_LINES).selectExpr("id AS linea_id", "compra_id")
    lines = join_parent(lines, headers, "compra_id", "inner", status="estado_pedido")
    receipts = warehouse.read(RECEIPTS).drop("compra_id")
    movement_cols = {
        "variant_id": "variante_id",
        "branch_id": "sucursal_id",
        "quantity": "cantidad",
        "unit_cost": "costo_unitario",
        "moved_at": "fecha_hora",
    }
    movements = warehouse.read(STOCK_MOVEMENTS).filter(
        F.col("tipo_movimiento_id") == PURCHASE
    )
    receipts = join_parent(receipts, movements, "movimiento_id", **movement_cols)
    outcomes = {
        "awaited": F.isnull("fecha_recepcion"),
        "rejected": F.isnull("movimiento_id"),
        "posted": F.lit(True),
    }
    return lines.join(receipts, "linea_id", "left").select(
        F.col("linea_id").alias("line_id"),
        F.col("compra_id").alias("order_id"),
        "status",
        F.col("fecha_recepcion").alias("received_on"),
        first_matching_label(outcomes).alias("outcome"),
        *movement_cols,
        F.col("movimiento_id").alias("movement_id"),
    )


def partial_deliveries(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[str] = ("2025-07-01", "2026-01-01"),
) -> DataFrame:
    """Receive deliveries per cut-off in a trial warehouse, and return the open orders' lines."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    warehouse = tables.trial_warehouse()
    order_ids = get_open_orders(warehouse)
    for cut_off in cut_offs:
        receive_deliveries(date.fromisoformat(cut_off), staging, warehouse)
    return get_delivery_states(order_ids, warehouse)
