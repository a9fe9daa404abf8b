"""Ingest raw files with varying schemas into a single typed Parquet table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.plans.reporting import report
from trastienda.schemas.codes import CHANNELS
from trastienda.schemas.model import Table
from trastienda.schemas.raw import POS_EXPORT
from trastienda.session import run_concurrently
from trastienda.sources.cells import is_column_absent
from trastienda.sources.outputs import write_table
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.staging import Staging


def ingest(input_path: str, table: Table, staging: Staging) -> DataFrame:
    """Load a directory of workbooks or CSV files into a new staging table and return it.

    Rows with a value that can't be cast to its column type are quarantined. The transforms accept
    the table as input and read it much faster than the raw files.
    """
    source = read_raw(staging.spark, input_path, table)
    job_name = f"ingest_{table.name}"
    ingested, rejected_count = run_concurrently(
        staging.spark,
        lambda: write_table(source.rows, staging.path(table)),
        lambda: (
            0
            if source.unreadable is None
            else staging.quarantine(job_name, source.unreadable)
        ),
    )
    report(job_name, rejected=rejected_count)
    return ingested


def ingest_till_exports(input_path: str, staging: Staging) -> DataFrame:
    """Ingest POS exports and flag lines that pass channel validation in `channel_ok`.

    Lines from a file without a channel column pass. If the file has the column, nulls fail.
    """
    lines = ingest(input_path, POS_EXPORT, staging)
    channel_ok = F.col("canal").isin(*CHANNELS).eqNullSafe(True) | is_column_absent(
        lines, "canal"
    )
    return lines.select(*POS_EXPORT.columns, channel_ok.alias("channel_ok"))
