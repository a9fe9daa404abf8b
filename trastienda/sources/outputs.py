"""Helpers for writing output tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trastienda.sources import files

# Produces Parquet files about a third smaller than Spark's default codec does.
COMPACT_CODEC = "zstd"


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose `rows` count is available after the write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def write_table(
    df: DataFrame,
    path: str,
    *partition_by: str,
    replace: bool = False,
    codec: str | None = None
) -> DataFrame:
    """Write a Parquet table and read it back. The path must not exist unless `replace` is set."""
    spark = df.sparkSession
    # Rebalancing avoids one file per task per partition, and still splits oversized partitions.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.partitionBy(*partition_by)
    if replace:
        files.ensure_replaceable(spark, path)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, compression=codec)
    written_df = spark.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df
