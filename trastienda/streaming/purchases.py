"""Streaming deduplication of purchase lines resent by the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.operators.frames import union_all
from trastienda.schemas.model import Table
from trastienda.schemas.raw import PURCHASE_EXPORT
from trastienda.sources.parquet_files import ensure_columns, stream_rows
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Transaction, Warehouse
from trastienda.streaming.replay import DEFAULT_BATCHES, replay
from trastienda.streaming.runner import start_stream

DISTINCT_PURCHASE_LINES = Table(
    "live_purchase_lines", *PURCHASE_EXPORT.without("seq").fields
)


def start_resend_filter(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct purchase line once, no matter how late a duplicate arrives.

    `dropDuplicates` would shuffle all duplicates of a line to one task, whereas an aggregation
    combines them map-side. `current_timestamp` is fixed within a micro-batch, even on retry, so a
    line is new if and only if its min and max `seen_at` are equal. File URIs also pass through the
    aggregation so that a batch can validate their Parquet footers before it commits.
    """
    spark = warehouse.spark
    columns = DISTINCT_PURCHASE_LINES.columns

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> int:
        batch_df = materialize(batch_df)
        uris = [uri for (uri,) in batch_df.select("uri").dropna().collect()]
        ensure_columns(spark, uris, PURCHASE_EXPORT)
        lines = batch_df.filter("uri IS NULL")
        transaction.append(DISTINCT_PURCHASE_LINES, lines.filter("is_new"))
        return lines.count()

    source_df = stream_rows(spark, inbox, PURCHASE_EXPORT)
    deduplicated_df = (
        union_all([source_df.select(columns), source_df.select("uri")])
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*columns, "uri")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    return start_stream(
        "resend_filter", deduplicated_df, warehouse, process_batch, every, "update"
    )


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the purchase export as a stream, and return its distinct lines."""
    warehouse = replay(
        Tables(spark, data_dir), [PURCHASE_EXPORT], start_resend_filter, batches
    )
    return warehouse.read(DISTINCT_PURCHASE_LINES)
