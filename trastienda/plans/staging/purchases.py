"""Clean the purchase export and split it into order headers and lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.functions.money import line_subtotal, round_money
from trastienda.functions.rules import all_not_null, first_failed_label
from trastienda.functions.text import is_filled
from trastienda.functions.times import parse_timestamp
from trastienda.operators.lookups import lookup
from trastienda.plans.reporting import Report, report
from trastienda.schemas.codes import ORDER_STATUSES
from trastienda.schemas.raw import PURCHASE_EXPORT
from trastienda.schemas.staged import STAGED_ORDERS, STAGED_ORDER_LINES
from trastienda.session import run_concurrently
from trastienda.sizing import bounded_tasks
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.staging import Staging, materialize_valid_and_rejected
from trastienda.sources.tables import Tables


def screen_purchases(raw: DataFrame) -> DataFrame:
    """Validate raw lines, adding the parsed `order_date` and a rejection `reason` if invalid."""
    is_complete = all_not_null("orden_compra_id", "proveedor_id", "order_date")
    reason = first_failed_label(
        {
            "missing_data": is_complete & is_filled("sku_variante"),
            "quantity": F.col("cantidad") > 0,
            "cost": F.col("costo_unitario_pactado") >= 0,
            "status": F.col("estado_pedido").isin(*ORDER_STATUSES),
        }
    )
    order_date = F.to_date(parse_timestamp(F.col("fecha_pedido")))
    return raw.withColumn("order_date", order_date).withColumn("reason", reason)


def valid_order_lines(screened: DataFrame) -> DataFrame:
    """Return the valid order lines, keeping the header values recorded on each line."""
    return screened.filter("reason IS NULL").select(_line_columns())


def _line_columns() -> list[Column | str]:
    return [
        "seq",
        F.col("orden_compra_id").alias("order_nro"),
        "order_date",
        F.col("proveedor_id").alias("supplier_id"),
        F.col("estado_pedido").alias("status"),
        F.col("sku_variante").alias("sku"),
        F.col("cantidad").alias("quantity"),
        round_money("costo_unitario_pactado").alias("unit_cost"),
    ]


def group_purchase_headers(lines: DataFrame) -> DataFrame:
    """Build one header per order with its total and its first line's date, supplier and status."""
    return lines.groupBy("order_nro").agg(
        *(
            F.min_by(name, "seq").alias(name)
            for name in ("order_date", "supplier_id", "status")
        ),
        total(line_subtotal(F.col("quantity"), "unit_cost")).alias("total"),
    )


def extract_purchase_headers(raw: DataFrame) -> DataFrame:
    """Build order headers from the valid lines of a raw export."""
    return group_purchase_headers(valid_order_lines(screen_purchases(raw)))


def purchase_lines(raw: DataFrame) -> DataFrame:
    """Return the valid lines of a raw export joined to their order headers."""
    lines = valid_order_lines(screen_purchases(raw))
    return _join_headers(lines, group_purchase_headers(lines))


def _join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    joined = lookup(lines.select(*STAGED_ORDER_LINES.columns), headers, "order_nro")
    return joined.select("seq", *STAGED_ORDERS.columns, "sku", "quantity", "unit_cost")


def count_by_status(headers: DataFrame) -> DataFrame:
    """Count orders per status and rank the statuses, with `place` 1 for the most frequent."""
    counts = headers.groupBy("status").agg(F.count("*").alias("order_count"))
    entry = F.struct((-F.col("order_count")).alias("rank_key"), "status", "order_count")
    # Valid orders have only three possible statuses, so the collected array stays small.
    ranking = counts.agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
    return ranking.select(F.posexplode("ranking")).selectExpr(
        "col.status", "col.order_count", "pos + 1 AS place"
    )


def stage_purchases(input_path: str, staging: Staging) -> Report:
    """Stage a purchase export's headers and lines, and quarantine its invalid lines."""
    source = read_raw(staging.spark, input_path, PURCHASE_EXPORT)
    with bounded_tasks(source.rows):
        screened = screen_purchases(source.rows)
        lines, rejects = materialize_valid_and_rejected(
            screened, PURCHASE_EXPORT, _line_columns()
        )
        header_count, line_count, rejected = run_concurrently(
            staging.spark,
            lambda: staging.write(STAGED_ORDERS, group_purchase_headers(lines)),
            lambda: staging.write(STAGED_ORDER_LINES, lines),
            lambda: staging.quarantine("stage_purchases", rejects, source.unreadable),
        )
    status_counts = count_by_status(staging.read(STAGED_ORDERS)).collect()
    return report(
        "stage_purchases",
        headers=header_count,
        lines=line_count,
        rejected=rejected,
        orders_by_status={row.status: row.order_count for row in status_counts},
    )


def transform_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the purchase export and return the staged lines joined to their order headers."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    stage_purchases(tables.raw_path(PURCHASE_EXPORT), staging)
    return _join_headers(staging.read(STAGED_ORDER_LINES), staging.read(STAGED_ORDERS))


def purchase_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending, received and cancelled orders in the purchase export."""
    return count_by_status(
        extract_purchase_headers(Tables(spark, data_dir).read(PURCHASE_EXPORT))
    )
