"""Streaming jobs on the stock ledger: low-stock alerts and sale-to-posting reconciliation.

These jobs keep their state in warehouse tables rather than per key in Spark's state store. Each
micro-batch therefore uses ordinary DataFrame operations, which can spread a hot key across tasks.
A batch only appends deltas, which are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.times import shift_time
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import broadcast_if_small, lookup
from trastienda.operators.ordered import accumulate, running_sum
from trastienda.operators.ranges import build_range_filter
from trastienda.plans.stock.movements import with_signed_quantity
from trastienda.schemas.codes import SALE
from trastienda.schemas.model import (
    COUNT,
    FLAG,
    ID,
    INT,
    LEDGER_AMOUNT,
    TIME,
    TOTAL,
    Field,
    Table,
)
from trastienda.schemas.stored import SALE_HEADERS, STOCK_MOVEMENTS, VARIANTS
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Transaction, Warehouse
from trastienda.streaming.replay import DEFAULT_BATCHES, replay
from trastienda.streaming.runner import start_file_stream


def merge_stock(changes: DataFrame) -> DataFrame:
    return changes.groupBy("variant_id").agg(total("stock").alias("stock"))


def still_waiting(entries: DataFrame) -> DataFrame:
    """Return the pending postings that have no corresponding settled entry."""
    is_settled = F.bool_or("is_settled").alias("is_settled")
    return (
        entries.groupBy(entries.drop("is_settled").columns)
        .agg(is_settled)
        .filter("NOT is_settled")
    )


LIVE_STOCK = Table(
    "live_stock", Field("variant_id", ID), Field("stock", TOTAL), merge=merge_stock
)
LOW_STOCK_ALERTS = Table(
    "low_stock_alerts",
    Field("movement_id", ID),
    *LIVE_STOCK.fields,
    Field("min_stock", INT),
)

SEEN_SALES = Table("live_seen_sales", Field("sale_id", ID), Field("sold_at", TIME))
MATCHED_POSTINGS = Table(
    "matched_postings",
    Field("movement_id", ID),
    Field("sale_id", ID),
    Field("quantity", LEDGER_AMOUNT),
    Field("posted_at", TIME),
)
PENDING_POSTINGS = Table(
    "live_waiting_postings",
    *MATCHED_POSTINGS.fields,
    Field("is_settled", FLAG),
    merge=still_waiting,
)

POSTING_DEADLINE_DAYS = 1


def find_alerts(
    movements: DataFrame, opening_stock: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return movements that, applied in id order, take stock from at least its minimum to below."""
    running_totals = accumulate(
        movements,
        ["variant_id"],
        ["movement_id"],
        change=running_sum("signed_quantity"),
    )
    stock_levels = variants.selectExpr(
        "id AS variant_id", "stock_minimo AS min_stock"
    ).join(opening_stock, "variant_id", "left")
    return (
        lookup(running_totals, stock_levels, "variant_id", "inner")
        .withColumn("stock", coalesce_zero("stock") + F.col("change"))
        .filter("stock < min_stock AND stock - signed_quantity >= min_stock")
    )


def start_low_stock_alerts(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Record an alert whenever stock drops below its minimum. Postings must arrive in id order."""

    def process_batch(postings: DataFrame, transaction: Transaction) -> None:
        movements = with_signed_quantity(postings)
        deltas = merge_stock(
            movements.selectExpr("variant_id", "signed_quantity AS stock")
        )
        appended = transaction.append(LIVE_STOCK, deltas)
        changed_ids = broadcast_if_small(appended.rows.select("variant_id"))
        opening_stock = warehouse.read(
            LIVE_STOCK, pick=lambda df: df.join(changed_ids, "variant_id", "left_semi")
        )
        variants = warehouse.read(VARIANTS).join(
            changed_ids.toDF("id"), "id", "left_semi"
        )
        transaction.append(
            LOW_STOCK_ALERTS, find_alerts(movements, opening_stock, variants)
        )

    inboxes = {STOCK_MOVEMENTS: inbox}
    return start_file_stream(
        "low_stock_alerts", inboxes, warehouse, process_batch, every
    )


def start_posting_match(
    sales_inbox: str, ledger_inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Record each sale posting dated up to a day after its sale, regardless of arrival order.

    A posting stays pending until its sale arrives, and is then either matched or discarded.
    """

    def process_batch(
        headers: DataFrame, ledger: DataFrame, transaction: Transaction
    ) -> None:
        new_sales = headers.selectExpr(
            "id AS sale_id", "fecha_hora AS sold_at"
        ).dropna()
        new_postings = (
            ledger.filter(F.col("tipo_movimiento_id") == SALE)
            .select("id", "referencia_id", "cantidad", "fecha_hora")
            .toDF(*MATCHED_POSTINGS.columns)
            .dropna()
        )
        # Prune state reads: stored sales only match new postings, and pending postings new sales.
        in_postings_range, in_sales_range = run_concurrently(
            warehouse.spark,
            lambda: build_range_filter(new_postings, "sale_id")("sale_id"),
            lambda: build_range_filter(new_sales, "sale_id")("sale_id"),
        )
        sales = (
            warehouse.read(SEEN_SALES).filter(in_postings_range).unionByName(new_sales)
        )
        pending = warehouse.read(
            PENDING_POSTINGS, pick=lambda df: df.filter(in_sales_range)
        )
        joined = materialize(
            lookup(union_all([pending, new_postings]), sales, "sale_id")
        )
        sold_at = F.col("sold_at")
        was_pending = F.isnotnull("is_settled")
        is_on_time = F.col("posted_at").between(
            sold_at, shift_time(sold_at, POSTING_DEADLINE_DAYS)
        )
        pending_status_changed = was_pending == sold_at.isNotNull()
        pending_updates = joined.filter(pending_status_changed).withColumn(
            "is_settled", was_pending
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.append(SEEN_SALES, new_sales),
            lambda: transaction.append(MATCHED_POSTINGS, joined.filter(is_on_time)),
            lambda: transaction.append(PENDING_POSTINGS, pending_updates),
        )

    inboxes = {SALE_HEADERS: sales_inbox, STOCK_MOVEMENTS: ledger_inbox}
    return start_file_stream("posting_match", inboxes, warehouse, process_batch, every)


def get_posting_status(warehouse: Warehouse) -> DataFrame:
    """Aggregate matched postings per sale seen so far. A zero count means no on-time posting."""
    posting_totals = (
        warehouse.read(MATCHED_POSTINGS)
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("postings"),
            F.sum("quantity").alias("posted_units"),
            F.min("posted_at").alias("first_posted_at"),
        )
    )
    return (
        warehouse.read(SEEN_SALES)
        .join(posting_totals, "sale_id", "left")
        .select(
            "sale_id",
            coalesce_zero("postings", COUNT).alias("postings"),
            coalesce_zero("posted_units").alias("posted_units"),
            "first_posted_at",
        )
    )


def stream_low_stock_alerts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the ledger as a stream, and return the alerts raised."""
    warehouse = replay(
        Tables(spark, data_dir), [STOCK_MOVEMENTS], start_low_stock_alerts, batches
    )
    return warehouse.read(LOW_STOCK_ALERTS)


def stream_sale_postings(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the sales and the ledger as two streams, and return each sale's posting status."""
    sources = [SALE_HEADERS, STOCK_MOVEMENTS]
    return get_posting_status(
        replay(Tables(spark, data_dir), sources, start_posting_match, batches)
    )
