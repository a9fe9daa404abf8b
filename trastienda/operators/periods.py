"""Range join between dates and the periods that contain them, as a bucketed equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.lookups import MAX_BROADCAST_ROWS, lookup

_BUCKET_BUDGET = 50_000


class PeriodIndex:
    """Index of inclusive date ranges, with one entry for each date bucket a range overlaps.

    Buckets are one day wide unless the periods are so long that this would produce more than
    `_BUCKET_BUDGET` entries, e.g. with an end date of 9999-12-31. Periods that have a null date
    or end before they start never match.
    """

    def __init__(self, periods: DataFrame, start: str, end: str):
        self._start = start
        self._end = end
        self._columns = periods.columns
        valid_periods = periods.filter(F.col(start) <= F.col(end))
        count, total_days = valid_periods.agg(
            F.count("*"), F.sum(F.datediff(end, start))
        ).first()
        self._width = (total_days or 0) // _BUCKET_BUDGET + 1
        self._is_small = _BUCKET_BUDGET + 2 * count <= MAX_BROADCAST_ROWS
        buckets = F.sequence(self._bucket(start), self._bucket(end))
        self._filed = valid_periods.withColumn("_bucket", F.explode(buckets))

    def join(self, df: DataFrame, date_col: str) -> DataFrame:
        """Inner join each row to every period that contains its date."""
        candidates = self._meet(df, date_col, self._filed, "inner")
        return candidates.filter(
            F.col(date_col).between(F.col(self._start), F.col(self._end))
        )

    def collect_into(self, df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        """Add a column with the sorted array of periods that contain each row's date."""
        periods_by_bucket = self._filed.groupBy("_bucket").agg(
            F.sort_array(F.collect_list(F.struct(*self._columns))).alias(output_col)
        )
        matching_periods = F.filter(
            output_col, lambda p: F.col(date_col).between(p[self._start], p[self._end])
        )
        candidates = self._meet(df, date_col, periods_by_bucket, "left")
        return candidates.withColumn(
            output_col, F.coalesce(matching_periods, F.array())
        )

    def _bucket(self, date_col: str):
        return F.floor(F.unix_date(date_col) / self._width)

    def _meet(
        self, df: DataFrame, date_col: str, index_df: DataFrame, how: str
    ) -> DataFrame:
        bucketed = df.withColumn("_bucket", self._bucket(date_col))
        lookup_df = F.broadcast(index_df) if self._is_small else index_df
        return lookup(bucketed, lookup_df, "_bucket", how).drop("_bucket")
