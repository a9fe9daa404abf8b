"""Split partitions into bounded-size tiles covering every pair that could still add an edge.

Partition *members* have the columns `row`, `home` (the partition), `weight`, `part` (the document's
current connected component) and `is_aloof` (no two documents with this flag are similar). Members
are hashed into groups of bounded weight called *sides*, and a tile consists of one or two sides.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.lookups import lookup

# A member's kind is a bitmask of these flags. Members that share a flag need not be compared.
_IN_LARGEST_PART, _ALOOF, _KINDS = 1, 2, 4


def find_unmerged_partitions(members_df: DataFrame, side_weight: int) -> DataFrame:
    """Return the partitions (`home`) that contain more than one connected component.

    `largest` is the heaviest component, `loose` is the total weight of the others, and `sides` is
    the number of sides needed for each member kind.
    """
    dissimilar_weight = F.sum(
        F.when(F.col("is_aloof"), F.col("weight")).otherwise(0)
    ).alias("aloof")
    components_df = members_df.groupBy("home", "part").agg(
        F.sum("weight").alias("weight"), dissimilar_weight
    )
    largest = F.max(F.struct("weight", "part", "aloof"))
    unmerged_weight, unmerged_dissimilar_weight = (
        F.sum(name) - largest[name] for name in ("weight", "aloof")
    )
    weight_by_kind = {
        0: unmerged_weight - unmerged_dissimilar_weight,
        _IN_LARGEST_PART: largest["weight"] - largest["aloof"],
        _ALOOF: unmerged_dissimilar_weight,
        _IN_LARGEST_PART | _ALOOF: largest["aloof"],
    }
    partitions_df = components_df.groupBy("home").agg(
        largest["part"].alias("largest"),
        unmerged_weight.alias("loose"),
        F.array(
            *(F.ceil(weight_by_kind[kind] / side_weight) for kind in range(_KINDS))
        ).alias("sides"),
    )
    return partitions_df.filter("loose > 0")


def assign_tiles(members_df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Return each member's `row`, `part` and `side`, replicated for every `tile` it belongs to."""
    in_largest = (F.col("part") == F.col("largest")).cast("int")
    kind = in_largest * _IN_LARGEST_PART + F.col("is_aloof").cast("int") * _ALOOF
    side_counts = F.col("sides")

    def get_sides_to_compare(other_kind: int) -> Column:
        side_ids = F.sequence(
            F.lit(other_kind), _KINDS * side_counts[other_kind] - 1, F.lit(_KINDS)
        )
        needs_comparison = (kind.bitwiseAND(other_kind) == 0) & (
            side_counts[other_kind] > 0
        )
        return F.when(needs_comparison, side_ids).otherwise(F.array())

    side = _KINDS * F.pmod(F.xxhash64("row"), side_counts[kind]) + kind
    opposite_sides = F.concat(*map(get_sides_to_compare, range(_KINDS)))
    replicated_df = lookup(members_df, partitions_df, "home", "inner").select(
        "row",
        "part",
        "home",
        side.alias("side"),
        F.explode(opposite_sides).alias("opposite"),
    )
    low = F.least("side", "opposite")
    high = F.greatest("side", "opposite")
    tile_key = F.struct("home", low.alias("low"), high.alias("high"))
    return replicated_df.select(tile_key.alias("tile"), "row", "part", "side")


def iter_candidate_pairs(
    sides: np.ndarray, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile member's index with the indices of its candidates in other components.

    Members are paired across the two sides, or within the side if there is only one. `sides` must
    be sorted. `components` may be updated during iteration.
    """
    right_start = int(np.searchsorted(sides, sides[-1]))
    for i in range(right_start or len(sides) - 1):
        start = right_start or i + 1
        yield i, start + np.flatnonzero(components[start:] != components[i])
