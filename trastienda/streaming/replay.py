"""Backfill by replaying stored tables through a streaming job in their original order."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.schemas.model import Table
from trastienda.sources.scratch import make_scratch_path
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

DEFAULT_BATCHES = 3


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split a DataFrame into contiguous, roughly equal-sized ranges of a non-null column."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    cutoffs = (
        df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else []
    )
    upper_bounds = [
        F.col(order_col) <= cutoff for cutoff in cutoffs or [0] * len(quantiles)
    ]
    bounds = [F.lit(False), *upper_bounds, F.lit(True)]
    return [df.filter(~lower & upper) for lower, upper in pairwise(bounds)]


def replay(
    tables: Tables,
    sources: Sequence[Table],
    start_job: Callable[..., StreamingQuery],
    batches: int,
) -> Warehouse:
    """Replay tables through a job in batches, and return the trial warehouse with its output.

    `start_job` takes one inbox per source, followed by the warehouse. The job stops after each
    batch and restarts from its checkpoint, as it would when run on a schedule.
    """
    spark = tables.spark
    root = tables.trial_warehouse().root
    inboxes = [make_scratch_path(spark, "inbox") for _ in sources]
    splits = [
        split_into_ranges(tables.read(source), source.key, batches)
        for source in sources
    ]
    for batch_dfs in zip(*splits):
        for df, inbox in zip(batch_dfs, inboxes):
            df.write.mode("append").parquet(inbox)
        start_job(*inboxes, Warehouse(spark, root)).awaitTermination()
    return Warehouse(spark, root)
