"""Surrogate key generation. Keys depend only on stored data, so they are stable on task retry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.ordered import OrderedGroups, row_number
from trastienda.sources.scratch import materialize_with_metrics

# Width of the row counter in monotonically_increasing_id. The upper bits hold the partition id.
_COUNTER_BITS = 33


def get_max_id(df: DataFrame, column: str = "id") -> int:
    """Return the maximum value of an id column, or 0 if it has no values."""
    return df.agg(F.max(column)).first()[0] or 0


def assign_consecutive_ids(
    df: DataFrame, order: Sequence[str], after: int, row_count: int | None = None
) -> DataFrame:
    """Add a consecutive `id` starting at `after` + 1, ordered by the unique key `order`.

    Pass `row_count`, if known, to save a scan.
    """
    numbered_df = OrderedGroups(df, [], order, row_count).accumulate(
        df, id=row_number()
    )
    return numbered_df.withColumn("id", F.col("id") + after)


def assign_unique_ids(df: DataFrame, after: int) -> DataFrame:
    """Materialize the rows to scratch storage, each with a unique positive `id` above `after`.

    Each partition gets an id range sized to the largest partition. Ids may have gaps, but need
    no sort, shuffle or extra scan, and don't depend on column values.
    """
    partition_id = F.shiftright("id", _COUNTER_BITS)
    row_index = F.col("id").bitwiseAND((1 << _COUNTER_BITS) - 1)
    materialized_df, metrics = materialize_with_metrics(
        df.withColumn("id", F.monotonically_increasing_id()),
        first_task=F.min(partition_id),
        longest=F.max(row_index) + 1,
    )
    offset = (partition_id - (metrics["first_task"] or 0)) * (
        metrics["longest"] or 0
    ) + row_index
    return materialized_df.withColumn("id", offset + (max(after, 0) + 1))
