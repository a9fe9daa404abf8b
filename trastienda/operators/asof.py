"""As-of joins: match each left row to the latest right row at or before its position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_all
from trastienda.operators.ordered import accumulate, running_max
from trastienda.sources.scratch import materialize


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    position: str,
    tiebreak: str,
) -> DataFrame:
    """Add a `match` struct with the latest same-key right row at or before each left row.

    Both sides must have the join `keys`, a non-null `position` and a `tiebreak` that distinguishes
    their rows. Among right rows at the same position, the highest `tiebreak` is chosen. `match`
    also includes the right row's remaining columns, and is null if nothing matches. The sides are
    unioned and sorted rather than joined pairwise, so the work is linear even for a hot key.
    """
    payload_cols = [
        name for name in right_df.columns if name not in (*keys, position, tiebreak)
    ]
    candidates = right_df.select(
        *keys,
        position,
        tiebreak,
        F.struct(position, tiebreak, *payload_cols).alias("_entry")
    )
    is_left_row = F.isnull("_entry")
    combined_df = materialize(union_all([left_df, candidates]))
    matched_df = accumulate(
        combined_df,
        keys,
        [position, is_left_row, tiebreak],
        match=running_max("_entry"),
    )
    return matched_df.filter(is_left_row).drop("_entry")
