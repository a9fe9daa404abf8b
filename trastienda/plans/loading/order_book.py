"""Place new purchase orders and close pending ones based on the statuses in purchase exports."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.money import overflows
from trastienda.functions.rules import first_matching_label
from trastienda.operators.keys import (
    assign_consecutive_ids,
    assign_unique_ids,
    get_max_id,
)
from trastienda.operators.lookups import join_parent, lookup
from trastienda.plans.loading.guard import LoadResult
from trastienda.plans.loading.posting import (
    arrivals,
    awaited_lines,
    choose_branch,
    post,
)
from trastienda.plans.reporting import Report, report
from trastienda.plans.retail.lead_times import dedupe_orders
from trastienda.plans.staging.purchases import extract_purchase_headers
from trastienda.plans.stock.replenishment import propose_orders
from trastienda.schemas.codes import CANCELLED, PENDING, RECEIVED
from trastienda.schemas.model import ID, MONEY
from trastienda.schemas.raw import PURCHASE_EXPORT
from trastienda.schemas.stored import PURCHASE_HEADERS, PURCHASE_LINES, SUPPLIERS
from trastienda.session import run_concurrently
from trastienda.sources.raw_inputs import read_raw_strict
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Transaction, Warehouse

_CLOSE_ORDERS_JOB = "update_order_statuses"
_PLACE_ORDERS_JOB = "place_purchase_orders"
_MAX_QUANTITY = 2**31 - 1


def compare_statuses(reported: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each reported order with its first stored `order_id`, if any, and its `outcome`."""
    deduped_orders = dedupe_orders(
        orders.select("id", "orden_compra_nro", "estado_pedido")
    )
    joined = reported.selectExpr("order_nro", "status AS reported").join(
        deduped_orders.toDF("order_id", "order_nro", "stored"), "order_nro", "left"
    )
    new_status = F.col("reported")
    old_status = F.col("stored")
    outcome_rules = {
        "not_stored": F.isnull("order_id"),
        "received": (old_status == PENDING) & (new_status == RECEIVED),
        "cancelled": (old_status == PENDING) & (new_status == CANCELLED),
        "unchanged": old_status == new_status,
        "conflict": F.lit(True),
    }
    return joined.withColumn("outcome", first_matching_label(outcome_rules))


def apply_status_updates(updates: DataFrame, transaction: Transaction) -> int:
    """Apply `new_status` to the orders matched on `id` and return the number updated."""

    def find_matching_orders(orders: DataFrame) -> DataFrame:
        return join_parent(orders, updates, "id", "left_semi")

    def update_status(orders: DataFrame) -> DataFrame:
        joined = join_parent(orders, updates, "id", new_status="new_status")
        return joined.withColumn(
            "estado_pedido", F.coalesce("new_status", "estado_pedido")
        )

    return transaction.rewrite(PURCHASE_HEADERS, find_matching_orders, update_status)


class OrderStatusUpdate:
    """Reconciles reported statuses (`order_nro`, `status`) with the orders in a warehouse.

    Attributes:
        reports: The materialized result of `compare_statuses`.
    """

    def __init__(self, reported: DataFrame, warehouse: Warehouse):
        self._warehouse = warehouse
        self.reports = materialize(
            compare_statuses(reported, warehouse.read(PURCHASE_HEADERS))
        )

    def arrivals(self, branch_id: int | None, now: datetime) -> DataFrame:
        """Return stock inflows for received orders' outstanding lines. Dates default to `now`."""
        lines = awaited_lines(self._orders("received"), self._warehouse)
        return arrivals(lines, branch_id, F.lit(now.isoformat()))

    def store(self, staging: Staging, transaction: Transaction) -> Report:
        """Write the new statuses and quarantine reports that conflict or match no stored order."""
        outcome = F.col("outcome")
        reason = F.when(outcome.isin("conflict", "not_stored"), outcome)
        validated_reports = self.reports.withColumn("reason", reason)
        closed_count, rejected = run_concurrently(
            staging.spark,
            lambda: apply_status_updates(
                self._orders("received", "cancelled"), transaction
            ),
            lambda: staging.quarantine(
                f"{_CLOSE_ORDERS_JOB}_reports", validated_reports
            ),
        )
        return {"closed": closed_count, "rejected_reports": rejected}

    def _orders(self, *outcomes: str) -> DataFrame:
        matching_reports = self.reports.filter(F.col("outcome").isin(*outcomes))
        return matching_reports.selectExpr("order_id AS id", "reported AS new_status")


def close_orders(
    export_path: str,
    staging: Staging,
    warehouse: Warehouse,
    now: datetime | None = None,
) -> LoadResult:
    """Mark pending orders as received or cancelled based on an export, and post stock movements.

    Both happen in one commit, so a rerun finds the orders closed and posts nothing. Lines already
    received in a partial delivery aren't posted again. Reports that conflict with the stored status
    or match no stored order are quarantined, as are lines that can't be posted.
    """
    now = now or datetime.now()
    job = f"{_CLOSE_ORDERS_JOB}_lines"
    reported = extract_purchase_headers(
        read_raw_strict(warehouse.spark, export_path, PURCHASE_EXPORT)
    )
    status_update = OrderStatusUpdate(reported, warehouse)
    inflows = status_update.arrivals(choose_branch(warehouse), now)
    with warehouse.transaction(now) as transaction:
        metrics, posted = run_concurrently(
            warehouse.spark,
            lambda: status_update.store(staging, transaction),
            lambda: post(job, inflows, staging, warehouse, transaction),
        )
    metrics.update(
        movements=posted.report["movements"], rejected_lines=posted.report["rejected"]
    )
    lines = posted.outcomes.withColumnsRenamed(
        {"referencia_id": "order_id", "id": "movement_id"}
    )
    orders = status_update.reports.filter("order_id IS NOT NULL")
    return LoadResult(
        report(_CLOSE_ORDERS_JOB, **metrics), _join_order_lines(orders, lines)
    )


def _join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join orders to lines, as an inner plus an anti join so skewed orders can be split."""
    unmatched = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return lookup(lines, orders, "order_id", "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def update_order_statuses(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Apply the export's statuses in a trial warehouse and return orders with their posted lines."""
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse()
    result = close_orders(
        tables.raw_path(PURCHASE_EXPORT), tables.trial_staging(), warehouse, now
    )
    headers = warehouse.read(PURCHASE_HEADERS)
    stored_orders = headers.selectExpr("id AS order_id", "estado_pedido AS status")
    return _join_order_lines(stored_orders, result.outcomes).selectExpr(
        "order_id",
        "coalesce(outcome, 'unchanged') AS outcome",
        "status",
        "line_id",
        "variante_id AS variant_id",
        "sucursal_id AS branch_id",
        "CAST(cantidad AS DECIMAL(10, 2)) AS quantity",
        "CAST(costo_unitario AS DECIMAL(10, 2)) AS unit_cost",
        "fecha_hora AS moved_at",
        "movement_id",
    )


def _build_supplier_orders(proposals: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate proposals into one order per known supplier, with its `total` and `outcome`."""
    supplier_totals = proposals.groupBy("supplier_id").agg(
        F.sum(F.col("proposed") * F.col("unit_cost")).alias("total"),
        F.max("proposed").alias("largest"),
    )
    has_overflow = overflows(F.col("total"), MONEY) | (F.col("largest") > _MAX_QUANTITY)
    matched = join_parent(supplier_totals, suppliers, "supplier_id", "left_semi")
    return matched.withColumn(
        "outcome", F.when(has_overflow, "violation").otherwise("placed")
    )


def place_orders(
    export_path: str,
    staging: Staging,
    warehouse: Warehouse,
    today: date,
    demand_days: int = 30,
) -> LoadResult:
    """Create one pending order per supplier from the reorder proposals, at most once per date.

    Proposals without a known supplier are quarantined. If an order's total or any quantity would
    overflow its column type, all of that supplier's proposals are quarantined.
    """
    export = read_raw_strict(warehouse.spark, export_path, PURCHASE_EXPORT)
    proposals = materialize(propose_orders(export, warehouse, demand_days))
    idempotency_key = f"{_PLACE_ORDERS_JOB}/{today}"
    if idempotency_key in warehouse.notes:
        metrics = report(_PLACE_ORDERS_JOB, orders=0, lines=0, is_repeat=True)
        rerun_columns = {
            "outcome": F.lit("placed_earlier"),
            "order_id": F.lit(None).cast(ID),
        }
        return LoadResult(metrics, proposals.withColumns(rerun_columns))

    orders, last_id, last_order_number = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _build_supplier_orders(proposals, warehouse.read(SUPPLIERS))
        ),
        lambda: max(
            warehouse.last_id(PURCHASE_HEADERS),
            warehouse.last_id(PURCHASE_LINES, "compra_id"),
        ),
        lambda: max(
            get_max_id(warehouse.read(PURCHASE_HEADERS), "orden_compra_nro"),
            get_max_id(export, "orden_compra_id"),
        ),
    )
    placed = assign_consecutive_ids(
        orders.filter("outcome = 'placed'"), ["supplier_id"], last_id
    )
    order_outcomes = placed.unionByName(
        orders.filter("outcome != 'placed'"), allowMissingColumns=True
    )
    order_outcomes = order_outcomes.selectExpr(
        "supplier_id", "outcome", "id AS order_id"
    )
    outcomes = lookup(proposals, order_outcomes, "supplier_id").fillna(
        {"outcome": "no_supplier"}
    )
    headers = placed.select(
        "id",
        (F.col("id") - last_id + last_order_number).alias("orden_compra_nro"),
        F.col("supplier_id").alias("proveedor_id"),
        F.col("total").alias("total_compra"),
    )
    lines = outcomes.filter("outcome = 'placed'").selectExpr(
        "order_id AS compra_id",
        "variant_id AS variante_id",
        "proposed AS cantidad",
        "unit_cost AS costo_unitario_pactado",
    )
    lines = assign_unique_ids(lines, warehouse.last_id(PURCHASE_LINES))
    validated_proposals = outcomes.withColumn(
        "reason", F.nullif("outcome", F.lit("placed"))
    )
    with warehouse.transaction(datetime.combine(today, time())) as transaction:
        new_headers, new_lines, rejected = run_concurrently(
            warehouse.spark,
            lambda: transaction.append(PURCHASE_HEADERS, headers),
            lambda: transaction.append(PURCHASE_LINES, lines),
            lambda: staging.quarantine(_PLACE_ORDERS_JOB, validated_proposals),
        )
        transaction.note(idempotency_key, new_headers.count)
    metrics = {
        "orders": new_headers.count,
        "lines": new_lines.count,
        "rejected": rejected,
    }
    return LoadResult(report(_PLACE_ORDERS_JOB, **metrics), outcomes)


def place_purchase_orders(
    spark: SparkSession, data_dir: str, today: date = date(2026, 1, 1)
) -> DataFrame:
    """Place orders in a trial warehouse and return each proposal with its stored order header."""
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse()
    export_path = tables.raw_path(PURCHASE_EXPORT)
    proposals = place_orders(
        export_path, tables.trial_staging(), warehouse, today
    ).outcomes
    header_cols = {
        "order_date": "fecha_pedido",
        "status": "estado_pedido",
        "total": "total_compra",
    }
    orders = warehouse.read_own(PURCHASE_HEADERS)
    joined = join_parent(
        proposals, orders, "order_id", **header_cols, order_nro="orden_compra_nro"
    )
    return joined.selectExpr(
        *("variant_id", "supplier_id", "proposed AS quantity", "unit_cost", "outcome"),
        *(*header_cols, "order_id", "order_nro"),
    )
