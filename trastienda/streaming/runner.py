"""Run streaming queries that commit each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.operators.frames import union_all
from trastienda.schemas.model import Table
from trastienda.session import set_defaults
from trastienda.sources import files
from trastienda.sources.parquet_files import read_new_files, stream_file_uris
from trastienda.sources.scratch import scratch_scope
from trastienda.sources.warehouse import Transaction, Warehouse
from trastienda.streaming.batches import BatchTransaction

# Data can arrive arbitrarily late, so streaming state never expires and should be kept off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_committed_row_count(warehouse: Warehouse, name: str) -> int:
    """Return the total row count across all committed batches of a stream."""
    return warehouse.notes.get(f"stream/{name}/rows", 0)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Transaction], int],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch in its own transaction.

    Spark retries any batch that it has not checkpointed as complete. The batch id is committed
    with the batch's writes, so a retry of an already committed batch is skipped.

    Args:
        process_batch: Must evaluate the batch exactly once and return its row count.
        every: Trigger interval such as "1 minute", or None to process available data and stop.
    """
    spark = warehouse.spark
    stream_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.catch_up()
        if batch_id <= warehouse.notes.get(stream_key, -1):
            # A skipped batch must still be evaluated to update the state store.
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch_scope(spark), BatchTransaction(warehouse) as transaction:
            count = process_batch(batch_df, transaction)
            transaction.note(stream_key, batch_id)
            transaction.note(
                f"{stream_key}/rows", get_committed_row_count(warehouse, name) + count
            )

    set_defaults(spark, _STATE_SETTINGS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", files.join(warehouse.root, "_streams", name))
        .trigger(**trigger)
        .start()
    )


def start_file_stream(
    name: str,
    inboxes: Mapping[Table, str],
    warehouse: Warehouse,
    process_rows: Callable[..., object],
    every: str | None,
) -> StreamingQuery:
    """Run `start_stream` over the Parquet files that arrive in one inbox per table.

    Spark tracks which files are new. Each is read with its own footer schema, as in a batch load.
    `process_rows` receives one DataFrame of new rows per table, followed by the transaction.
    """
    spark = warehouse.spark

    def process_batch(files_df: DataFrame, transaction: Transaction) -> int:
        # Safe to collect: this is no larger than the file listing the stream already holds.
        uris = files_df.collect()
        row_offset = get_committed_row_count(warehouse, name)
        batch_dfs = [
            read_new_files(
                spark,
                [uri for uri, source in uris if source == table.name],
                table,
                row_offset,
            )
            for table in inboxes
        ]
        process_rows(*batch_dfs, transaction)
        return sum(df.count() for df in batch_dfs)

    file_stream = union_all(
        stream_file_uris(spark, inbox).withColumn("table", F.lit(table.name))
        for table, inbox in inboxes.items()
    )
    return start_stream(name, file_stream, warehouse, process_batch, every)
