"""Deduplication by key with an explicit ordering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order` value for each key."""
    return _dedupe(df, keys, order, F.min_by)


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Keep the row with the highest `order` value for each key."""
    return _dedupe(df, keys, order, F.max_by)


def _dedupe(
    df: DataFrame, keys: Sequence[str], order: Column | str, agg_fn: Callable
) -> DataFrame:
    # Unlike a window, an aggregate combines map-side, so each task shuffles only one row per key.
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), order).alias("_kept")
    )
    return deduped_df.select(*keys, "_kept.*").select(*df.columns)
