"""Running aggregates and row numbers over groups of any size.

A window function processes a whole group in one task. To handle skew, large groups are
range-partitioned into slices by sort key. Each slice is windowed independently and then combined
with the carry-over from the preceding slices, which is computed from one summary row per slice.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

MIN_SLICE_ROWS_SETTING = "spark.trastienda.minSliceRows"

_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
# Caps the sample, the split points and the broadcast slice totals regardless of input size.
_MAX_SLICES = 50_000
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """The rows of a group that a running aggregate covers, relative to the current row."""

    THROUGH = "the earlier rows and itself"
    BEFORE = "the earlier rows"
    AFTER = "the later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate and the function that combines two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    span: WindowFrame


def running_sum(
    value: Column | str, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Sum the non-null values in the window frame. The sum is null if there are none."""
    return RunningAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value, span
    )


def running_max(
    value: Column | str, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, span)


def running_min(
    value: Column | str, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, span)


def row_number() -> RunningAggregate:
    return running_sum(F.lit(1))


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[Column], span: WindowFrame
) -> WindowSpec:
    sort_cols = (
        [column.desc() for column in order] if span is WindowFrame.AFTER else order
    )
    frame_end = Window.currentRow if span is WindowFrame.THROUGH else -1
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


class OrderedGroups:
    """Split points for a DataFrame's large groups, estimated from a row count and a sample.

    The input is scanned several times, so it should be materialized. Sampling only affects how
    balanced the slices are: results are exact for any choice of split points.

    Args:
        rows: The input DataFrame.
        keys: The grouping columns. If empty, all rows form one group.
        order: Sort keys (ascending, nulls first). Must be unique within each group.
        count: The row count, if already known.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        count: int | None = None,
    ):
        self._keys = list(keys)
        self._order = [F.col(key) if isinstance(key, str) else key for key in order]
        group_hash = F.xxhash64(*keys) if keys else F.lit(0)
        self._point = F.struct(
            group_hash.alias("group"),
            *(key.alias(f"key{i}") for i, key in enumerate(self._order)),
        )
        points = rows.select(self._point.alias("point"))
        split_points = _choose_split_points(
            points, points.count() if count is None else count
        )
        self._has_cuts = bool(split_points)
        self._levels = _build_binary_search_levels(
            split_points, points.schema["point"].dataType
        )
        split_groups = {json.loads(point)["group"] for point in split_points}
        self._is_cut = group_hash.isin(*split_groups) if keys else F.lit(True)

    def accumulate(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates to the input, or to derived rows with the same keys and order."""
        sliced_df = self._sliced(rows)
        partition_cols = [*self._keys, "_slice"]
        windowed_df = sliced_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _build_window_spec(partition_cols, self._order, agg.span)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self._has_cuts:
            return windowed_df.drop("_slice")
        carryover_df = self._carried(sliced_df, aggregates)
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in partition_cols
        ]
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: a split point adds at most two slices, so at most 2 * _MAX_SLICES rows.
        joined_df = windowed_df.join(F.broadcast(carryover_df), join_conditions, "left")
        return joined_df.withColumns(combined_cols).drop(
            "_slice", *carryover_df.columns
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of split points at or before each row of a split group.

        The binary search is unrolled into one projection per step, because Spark generates code
        for projections but not for loops over arrays.
        """
        if self._keys and not self._has_cuts:
            return rows.withColumn("_slice", F.lit(0))
        rows = rows.withColumns(
            {"_point": F.when(self._is_cut, self._point), "_slice": F.lit(0)}
        )
        for level in self._levels:
            next_bit = F.when(F.get(level, "_slice") <= F.col("_point"), 1).otherwise(0)
            rows = rows.withColumn("_slice", F.col("_slice") * 2 + next_bit)
        return rows.drop("_point")

    def _carried(
        self, sliced_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices of the same split group."""
        slice_totals = (
            sliced_df.filter(self._is_cut)
            .groupBy(*self._keys, "_slice")
            .agg(
                F.min(self._point["group"]).alias("_group"),
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ),
            )
        )
        carryover_cols = []
        for name, agg in aggregates.items():
            span = (
                WindowFrame.AFTER
                if agg.span is WindowFrame.AFTER
                else WindowFrame.BEFORE
            )
            window = _build_window_spec(
                ["_group", *self._keys], [F.col("_slice")], span
            )
            carryover_cols.append(agg.aggregate(name).over(window))
        output_names = [
            f"_carried_{name}" for name in (*self._keys, "_slice", *aggregates)
        ]
        return slice_totals.select(*self._keys, "_slice", *carryover_cols).toDF(
            *output_names
        )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add per-group running aggregates to a materialized DataFrame. See `OrderedGroups`."""
    return OrderedGroups(rows, keys, order).accumulate(rows, **aggregates)


def _choose_split_points(points: DataFrame, count: int) -> list[str]:
    """Return sorted, evenly spaced split points as JSON for groups larger than one slice."""
    conf = points.sparkSession.conf
    num_slices = min(
        count // int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))),
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        _MAX_SLICES,
    )
    if num_slices < 2:
        return []
    step = _SAMPLES_PER_SLICE
    sample = points.sample(min(1.0, num_slices * step / count), seed=0)
    sorted_sample = F.col("sample")
    split_points = F.filter(
        sorted_sample,
        lambda point, i: (i % step == 0)
        & (F.get(sorted_sample, i - step)["group"] == point["group"]),
    )
    return (
        sample.agg(F.sort_array(F.collect_list("point")).alias("sample"))
        .select(F.transform(split_points, lambda point: F.to_json(point, _EXACT_JSON)))
        .first()[0]
    )


def _build_binary_search_levels(
    split_points: Sequence[str], point_type: DataType
) -> list[Column]:
    """Group split points by binary search depth: the median, then the quartiles, and so on."""
    strides = [
        2**power for power in reversed(range(max(len(split_points), 1).bit_length()))
    ]
    levels = [",".join(split_points[stride - 1 :: 2 * stride]) for stride in strides]
    return [
        F.from_json(F.lit(f"[{level}]"), ArrayType(point_type), _EXACT_JSON)
        for level in levels
    ]
