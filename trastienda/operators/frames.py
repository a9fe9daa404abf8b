"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RANGE_BLOCK = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Use a balanced tree: each union re-analyses its whole plan, so a chain takes quadratic time.
    middle = len(dfs) // 2
    left_df = union_all(dfs[:middle])
    right_df = union_all(dfs[middle:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan across all cores if it has too few non-empty splits to use them.

    Intended for expensive per-row work on a few unsplittable files or row groups. Large inputs
    are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_cores / 2 < num_splits <= num_cores:
        num_splits = df.select(F.spark_partition_id()).distinct().count()
    return df if num_splits > num_cores / 2 else df.repartition(num_cores, key)


def explode_range(
    df: DataFrame, count: Column, output_col: str, num_partitions: int = 0
) -> DataFrame:
    """Repeat each row `count` times, numbering the copies from 1 in `output_col`.

    Long ranges are split into blocks and repartitioned before being exploded. If `num_partitions`
    is not set, Spark chooses it from the size of the blocks, not the size of the exploded result.
    """
    block_starts = F.sequence(
        F.lit(1).cast("long"), count.cast("long"), F.lit(_RANGE_BLOCK).cast("long")
    )
    blocks = df.filter(count > 0).withColumn("_from", F.explode(block_starts))
    blocks = (
        blocks.repartition(num_partitions)
        if num_partitions
        else blocks.hint("rebalance")
    )
    numbers = F.sequence("_from", F.least(F.col("_from") + (_RANGE_BLOCK - 1), count))
    return blocks.withColumn(output_col, F.explode(numbers)).drop("_from")
