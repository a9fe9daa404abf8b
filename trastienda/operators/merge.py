"""Upsert and insert-if-missing operations for merging a batch into a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.keys import assign_consecutive_ids
from trastienda.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert.

    Attributes:
        table: The full table after the upsert.
        changes: One row per batch key, with `stored_id` (null if the key is new) and
            `accepted_rows`, the number of batch rows with that key.
        inserted: The number of new keys.
    """

    table: DataFrame
    changes: DataFrame
    inserted: int


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    order: str,
    mutable_cols: Sequence[str],
    last_id: int,
) -> UpsertResult:
    """Merge a batch into a table as if its rows were applied one by one in `order`.

    `mutable_cols` take their values from the key's last batch row, including nulls. Other columns
    keep their existing values, or use the first batch row if the key is new. Existing ids never
    change, and new ids start after `last_id`. If the target has duplicate keys, the row with the
    highest id is updated.
    """
    shared_cols = [name for name in target.columns if name in batch.columns]
    immutable_cols = [
        name for name in shared_cols if name not in ("id", key, *mutable_cols)
    ]
    deduped_df = batch.groupBy(key).agg(
        F.count("*").alias("accepted_rows"),
        *(F.min_by(name, order).alias(name) for name in immutable_cols),
        *(F.max_by(name, order).alias(name) for name in mutable_cols),
    )
    stored_ids = target.groupBy(key).agg(F.max("id").alias("stored_id"))
    is_new = F.isnull("stored_id")
    changes, metrics = materialize_with_metrics(
        deduped_df.join(stored_ids, key, "left"), inserted=F.count_if(is_new)
    )

    updates = changes.filter(F.isnotnull("stored_id")).select(
        F.col("stored_id").alias("id"), F.struct(*mutable_cols).alias("_update")
    )
    is_updated = F.isnotnull("_update")
    updated_df = target.join(updates, "id", "left").withColumns(
        {
            name: F.when(is_updated, F.col(f"_update.{name}")).otherwise(F.col(name))
            for name in mutable_cols
        }
    )
    inserted_df = assign_consecutive_ids(
        changes.filter(is_new), [key], last_id, metrics["inserted"]
    )
    return UpsertResult(
        table=updated_df.unionByName(inserted_df, allowMissingColumns=True).select(
            *target.columns
        ),
        changes=changes.select(key, "stored_id", "accepted_rows"),
        inserted=metrics["inserted"],
    )


def insert_missing(target: DataFrame, batch: DataFrame, last_id: int) -> DataFrame:
    """Return the distinct batch rows not in `target`, with ids after `last_id`, ready to append."""
    existing_df = target.select(*batch.columns).distinct()
    missing_df = batch.distinct().join(existing_df, batch.columns, "left_anti")
    missing_df, metrics = materialize_with_metrics(missing_df, count=F.count("*"))
    return assign_consecutive_ids(missing_df, batch.columns, last_id, metrics["count"])
