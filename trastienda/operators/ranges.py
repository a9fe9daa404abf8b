"""Range predicates that prune a scan before joining on a set of ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.rules import any_of

_BLOCK_BITS = 12
_MAX_RANGES = 24


def build_range_filter(
    df: DataFrame, column: str, bounds: tuple[int | None, int | None] | None = None
) -> Callable[[str], Column]:
    """Return a function that maps a column name to a predicate covering the integers in `column`.

    The predicate is a short list of ranges, which enables Parquet file skipping but may admit
    some false positives. An isolated value gets its own equality check, which can use Bloom
    filters, rather than widening a range. Pass the min and max as `bounds`, if known, to save a
    scan.
    """
    low, high = bounds or df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return lambda name: F.lit(False)
    block = F.shiftright(column, max((high - low).bit_length() - _BLOCK_BITS, 0))
    block_bounds = (
        df.filter(F.isnotnull(column)).groupBy(block).agg(F.min(column), F.max(column))
    )
    blocks, lows, highs = zip(*sorted(block_bounds.collect()))
    gaps = [i for i in range(1, len(lows)) if blocks[i] > blocks[i - 1] + 1]
    gaps_by_size = sorted(gaps, key=lambda i: highs[i - 1] - lows[i])
    splits = sorted(gaps_by_size[: _MAX_RANGES - 1])
    ranges = [
        (lows[i], highs[j - 1]) for i, j in zip([0, *splits], [*splits, len(lows)])
    ]
    return lambda name: any_of(_within(F.col(name), *endpoints) for endpoints in ranges)


def _within(value: Column, low: int, high: int) -> Column:
    return value == low if low == high else value.between(low, high)
