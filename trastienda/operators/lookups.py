"""Many-to-one joins: business keys to ids, and ids to attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most `MAX_BROADCAST_ROWS` rows.

    Intended for derived tables, whose size Spark overestimates until it has already shuffled the
    other side of the join.
    """
    is_small = table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(table) if is_small else table


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force the next join on this DataFrame to use a shuffle sort-merge join.

    Spark estimates size from compressed files, and from the input of an explode rather than its
    output. Without the hint, it may underestimate a side and broadcast millions of rows.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with unique join keys.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle. A
    table that was just grouped by the join key needs no shuffle, which silently disables skew
    handling. Joining on `greatest(key, key)`, which the planner doesn't recognise as equal to the
    key, keeps it enabled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = table.withColumns(
        {key_aliases[key]: F.greatest(key, key) for key in keys}
    ).drop(*keys)
    joined_df = rows.join(
        lookup_df, [F.col(key) == F.col(key_aliases[key]) for key in keys], how
    )
    return joined_df.drop(*key_aliases.values())


def join_parent(
    rows: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    how: str = "left",
    **columns: str,
) -> DataFrame:
    """Join `foreign_key` to the parent's id, adding columns given as `new_name="parent_column"`."""
    select_exprs = [
        f"`{source}` AS `{name}`"
        for name, source in {foreign_key: "id", **columns}.items()
    ]
    return lookup(rows, parent.selectExpr(*select_exprs), foreign_key, how)


def resolve_key(
    rows: DataFrame, table: DataFrame, on: Mapping[str, str], name: str
) -> DataFrame:
    """Look up the `table` id by business key and add it as column `name`, or null if unmatched.

    `on` maps columns of `rows` to columns of `table`. Duplicate business keys resolve to the
    highest id, so the join never fans out.
    """
    keys = [F.col(right_col).alias(left_col) for left_col, right_col in on.items()]
    return lookup(rows, table.groupBy(*keys).agg(F.max("id").alias(name)), list(on))


def find_unmatched_keys(
    rows: DataFrame, table: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return distinct keys missing from `table`, including null, with row counts in `affected`."""
    existing_keys = table.select(
        *(F.col(right_col).alias(left_col) for left_col, right_col in on.items())
    ).distinct()
    key_counts = rows.groupBy(*on).agg(F.count("*").alias("affected"))
    return key_counts.join(existing_keys, list(on), "left_anti")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that sends each group to one task."""
    aggregated_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(rows, aggregated_df, keys)
