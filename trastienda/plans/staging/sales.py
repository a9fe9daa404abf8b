"""Clean the point-of-sale (POS) export and split it into ticket headers and lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import first_non_null, total
from trastienda.functions.money import round_money
from trastienda.functions.rules import all_not_null, first_failed_label
from trastienda.functions.text import is_dni, is_filled, normalize_dni
from trastienda.functions.times import parse_timestamp
from trastienda.operators.frames import repartition_if_few_splits
from trastienda.operators.lookups import lookup
from trastienda.plans.reporting import Report, report
from trastienda.schemas.codes import CHANNELS
from trastienda.schemas.raw import POS_EXPORT
from trastienda.schemas.staged import STAGED_SALE_LINES, STAGED_TICKETS
from trastienda.session import run_concurrently
from trastienda.sizing import bounded_tasks
from trastienda.sources.cells import is_column_absent, with_optional_columns
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.staging import Staging, materialize_valid_and_rejected
from trastienda.sources.tables import Tables

# Header fields that the POS export repeats on each line, mapped to their raw source columns.
HEADER_FIELDS = {
    "sold_at": "fecha_hora",
    "dni": "dni_cliente",
    "branch": "sucursal",
    "channel": "canal",
    "employee_id": "empleado_id",
    "payment_method_id": "metodo_pago_id",
    "campaign_id": "campania_id",
}


def screen_sales(raw: DataFrame) -> DataFrame:
    """Validate raw lines, adding parsed `sold_at` and `dni` and a rejection `reason` if invalid.

    Amounts are validated before rounding. The channel is validated only if its column is present.
    """
    raw = with_optional_columns(raw, POS_EXPORT)
    has_keys = is_dni("dni_cliente") & is_filled("sku_variante")
    reason = first_failed_label(
        {
            "missing_data": all_not_null("ticket_nro", "sold_at") & has_keys,
            "quantity": F.col("cantidad") > 0,
            "price": F.col("precio_unitario_cobrado") >= 0,
            "cost": F.col("costo_unitario_historico") >= 0,
            "channel": F.col("canal").isin(*CHANNELS) | is_column_absent(raw, "canal"),
        }
    )
    parsed = {
        "sold_at": parse_timestamp(F.col("fecha_hora")),
        "dni": normalize_dni("dni_cliente"),
    }
    return raw.withColumns(parsed).withColumn("reason", reason)


def valid_sale_lines(screened: DataFrame) -> DataFrame:
    """Return the valid lines with their own header values. The POS subtotal is not recomputed."""
    return screened.filter("reason IS NULL").select(_line_columns())


def _line_columns() -> list[Column | str]:
    return [
        "seq",
        "ticket_nro",
        "sold_at",
        "dni",
        F.col("sucursal").alias("branch"),
        F.col("canal").alias("channel"),
        F.col("empleado_id").alias("employee_id"),
        F.col("metodo_pago_id").alias("payment_method_id"),
        F.col("campania_id").alias("campaign_id"),
        F.col("sku_variante").alias("sku"),
        F.col("cantidad").alias("quantity"),
        round_money("precio_unitario_cobrado").alias("unit_price"),
        round_money("costo_unitario_historico").alias("unit_cost"),
        round_money("subtotal").alias("subtotal"),
        F.col("promocion_id").alias("promotion_id"),
    ]


def first_header_values(*names: str) -> list[Column]:
    """Build a first-non-null aggregate per header field. Values may come from different lines."""
    return [first_non_null(name, "seq").alias(name) for name in names]


def group_sales_headers(lines: DataFrame) -> DataFrame:
    """Build one header per ticket, summing the line subtotals into `total`."""
    return lines.groupBy("ticket_nro").agg(
        *first_header_values(*HEADER_FIELDS), total("subtotal").alias("total")
    )


def stage_sales(input_path: str, staging: Staging) -> Report:
    """Stage a POS export's headers and lines, and quarantine its invalid lines."""
    source = read_raw(staging.spark, input_path, POS_EXPORT)
    with bounded_tasks(source.rows):
        screened = screen_sales(repartition_if_few_splits(source.rows, "seq"))
        lines, rejects = materialize_valid_and_rejected(
            screened, POS_EXPORT, _line_columns()
        )
        header_count, line_count, rejected = run_concurrently(
            staging.spark,
            lambda: staging.write(STAGED_TICKETS, group_sales_headers(lines)),
            lambda: staging.write(STAGED_SALE_LINES, lines),
            lambda: staging.quarantine("stage_sales", rejects, source.unreadable),
        )
    return report(
        "stage_sales", headers=header_count, lines=line_count, rejected=rejected
    )


def transform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the POS export and return the staged lines joined to their ticket headers."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    stage_sales(tables.raw_path(POS_EXPORT), staging)
    lines = lookup(
        staging.read(STAGED_SALE_LINES), staging.read(STAGED_TICKETS), "ticket_nro"
    )
    detail_columns = STAGED_SALE_LINES.without("seq", "ticket_nro").columns
    return lines.select("seq", *STAGED_TICKETS.columns, *detail_columns)
