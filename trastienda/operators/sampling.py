"""Deterministic stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.draws import uniform


def sample_per_group(
    df: DataFrame, group_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per group without replacement, numbered from 1 in `pick_no`.

    Spark applies the limit within each task before the shuffle, so a large group is never
    shuffled in full to a single partition.
    """
    window = Window.partitionBy(group_col).orderBy(uniform(key, seed, "sample"), key)
    return df.withColumn("pick_no", F.row_number().over(window)).filter(
        F.col("pick_no") <= size
    )
