"""Incrementally update ticket headers and hourly revenue from the point-of-sale (POS) stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.aggregates import total
from trastienda.functions.times import hour_start
from trastienda.plans.staging.sales import HEADER_FIELDS, screen_sales, valid_sale_lines
from trastienda.schemas.model import COUNT, ID, TEXT, TIME, TOTAL, Field, Table
from trastienda.schemas.raw import POS_EXPORT
from trastienda.schemas.staged import STAGED_SALE_LINES, STAGED_TICKETS
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Transaction, Warehouse
from trastienda.streaming.replay import DEFAULT_BATCHES, replay
from trastienda.streaming.runner import start_file_stream

# Each header value is stored with the `seq` of its source line, so that a late-arriving line
# with a lower `seq` can still override it.
_SOURCE_SEQ_COLUMNS = {name: f"{name}_seq" for name in HEADER_FIELDS}


def merge_tickets(partial: DataFrame) -> DataFrame:
    """Merge partial header aggregates into one row per ticket."""
    return partial.groupBy("ticket_nro").agg(
        *(
            F.min_by(name, seq_col).alias(name)
            for name, seq_col in _SOURCE_SEQ_COLUMNS.items()
        ),
        total("total").alias("total"),
        F.sum("line_count").alias("line_count"),
        *(F.min(seq_col).alias(seq_col) for seq_col in _SOURCE_SEQ_COLUMNS.values()),
    )


def merge_hours(partial: DataFrame) -> DataFrame:
    return partial.groupBy("hour_start", "branch", "channel").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    )


LIVE_TICKETS = Table(
    "live_sale_headers",
    *STAGED_TICKETS.fields,
    Field("line_count", COUNT),
    *(Field(seq_col, ID) for seq_col in _SOURCE_SEQ_COLUMNS.values()),
    merge=merge_tickets,
)
LIVE_SALE_LINES = Table("live_sale_lines", *STAGED_SALE_LINES.fields)
REJECTED_SALE_LINES = Table(
    "live_rejected_sale_lines", *POS_EXPORT.fields, Field("reason", TEXT)
)

HOURLY_REVENUE = Table(
    "hourly_revenue",
    Field("hour_start", TIME),
    Field("branch", TEXT),
    Field("channel", TEXT),
    Field("line_count", COUNT),
    Field("units", COUNT),
    Field("revenue", TOTAL),
    merge=merge_hours,
)


def start_sales_ingest(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean incoming POS lines and maintain ticket headers, even when a ticket spans batches.

    Each batch appends partial headers for its own lines, and never reads or rewrites earlier ones.
    """

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        validated = materialize(screen_sales(batch_df))
        lines = valid_sale_lines(validated)
        seq_exprs = {
            seq_col: F.when(F.isnotnull(name), F.col("seq"))
            for name, seq_col in _SOURCE_SEQ_COLUMNS.items()
        }
        partial_headers = lines.withColumns(
            {**seq_exprs, "total": F.col("subtotal"), "line_count": F.lit(1)}
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.append(LIVE_TICKETS, merge_tickets(partial_headers)),
            lambda: transaction.append(LIVE_SALE_LINES, lines),
            lambda: transaction.append(
                REJECTED_SALE_LINES, validated.filter("reason IS NOT NULL")
            ),
        )

    return start_file_stream(
        "sales_ingest", {POS_EXPORT: inbox}, warehouse, process_batch, every
    )


def start_hourly_revenue(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate sales by hour, branch and channel. Each batch appends its own partial sums."""

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        line_metrics = valid_sale_lines(screen_sales(batch_df)).select(
            hour_start("sold_at").alias("hour_start"),
            "branch",
            "channel",
            F.lit(1).alias("line_count"),
            F.col("quantity").alias("units"),
            F.col("subtotal").alias("revenue"),
        )
        transaction.append(HOURLY_REVENUE, merge_hours(line_metrics))

    return start_file_stream(
        "hourly_revenue", {POS_EXPORT: inbox}, warehouse, process_batch, every
    )


def stream_sales_ingest(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the POS export as a stream, and return the final ticket headers."""
    warehouse = replay(
        Tables(spark, data_dir), [POS_EXPORT], start_sales_ingest, batches
    )
    return warehouse.read(LIVE_TICKETS).select(*STAGED_TICKETS.columns, "line_count")


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the POS export as a stream, and return the final hourly aggregates."""
    warehouse = replay(
        Tables(spark, data_dir), [POS_EXPORT], start_hourly_revenue, batches
    )
    return warehouse.read(HOURLY_REVENUE)
