"""Uniformly shuffle rows into exactly sized shards, using only built-in Spark functions.

Implements Gustedt's algorithm ("Efficient sampling of random permutations", 2008). Input rows are
partitioned into *blocks*, and each shard is split into contiguous, fixed-size output partitions
called *lanes*. The number of rows that each block sends to each lane is sampled from its
distribution under a uniform permutation. Each block permutes its rows and distributes them by
those counts, then each lane permutes the rows it received.

Block and lane sizes grow with the square root of the row count, which keeps the count matrix small
relative to the data. They are also capped in bytes, so no task has to hold a large shard.
"""

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trastienda.llm import corpus
from trastienda.llm.hypergeometric import sample_count_matrix
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup

# Block size in multiples of sqrt(row count). At 16, the count matrix has one cell per 256 rows.
_ROOTS_PER_BLOCK = 16
_COPIES_PER_RUN = 10_000


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, block_bytes: int = 256 << 20
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` in it. Shard sizes differ by at most one.

    Accepts any schema, including null values. The order depends only on the seed and the row
    values, so it is deterministic across clusters and retries. Duplicate rows are placed
    independently. If there are fewer rows than shards, the last shards are empty.
    Input columns are preserved unless an output column replaces them. Empty input gives empty output.

    Args:
        block_bytes: Maximum average size of a block or lane, with values measured as strings.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    df = df.drop("shard", "slot")
    input_columns = df.columns
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    keyed_df, keys_df = _add_random_keys(renamed_df, seed)

    num_rows, total_bytes = keys_df.agg(F.count("*"), F.sum("bytes")).first()
    num_blocks = (
        max(isqrt(num_rows) // _ROOTS_PER_BLOCK, (total_bytes or 0) // block_bytes) + 1
    )
    lanes_per_shard = ceil(num_blocks / num_shards)
    block = F.pmod(F.xxhash64("draw"), num_blocks).alias("block")

    def get_lane_offset(lane: Column) -> Column:
        """Return the lane's first slot in its shard. Lanes are assigned to shards round-robin."""
        shard_size = _integer_divide(
            F.lit(num_rows + num_shards - 1) - lane % num_shards, num_shards
        )
        return _integer_divide(
            shard_size * _integer_divide(lane, num_shards), lanes_per_shard
        )

    lanes_df = df.sparkSession.range(num_shards * lanes_per_shard).toDF("lane")
    lane = F.col("lane")
    lane_sizes_df = lanes_df.withColumn(
        "size", get_lane_offset(lane + num_shards) - get_lane_offset(lane)
    )
    matrix_df = sample_count_matrix(
        keys_df.groupBy(block).agg(F.count("*").alias("size")), lane_sizes_df, seed
    )

    assigned_df = _assign_lanes(keyed_df.select("*", block), matrix_df)
    lane_window = Window.partitionBy("lane").orderBy(
        F.xxhash64("rank", "draw"), "block", "rank"
    )
    shard = lane % num_shards
    slot = get_lane_offset(lane) + F.row_number().over(lane_window)
    return assigned_df.select(*renamed_df.columns, shard, slot - 1).toDF(
        *input_columns, "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write Parquet to a new directory per shard. Reading files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _add_random_keys(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a random key `draw` added, and a DataFrame of just `draw` and `bytes`.

    The key is a hash of the row's values, so duplicate rows would share it and skew one block.
    To avoid this, duplicates are counted and regenerated with the copy index hashed into the key.
    """
    hashed_df = df.withColumn(
        "draw", F.xxhash64(F.lit(seed), *map(_to_hashable, df.schema))
    )
    copy_count = F.count("*").alias("copies")
    column_bytes = (
        F.nvl(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in df.columns
    )
    row_bytes = F.max(sum(column_bytes, F.lit(0).cast("long"))).alias("bytes")
    key_counts_df = corpus.store(hashed_df.groupBy("draw").agg(copy_count, row_bytes))
    if key_counts_df.filter("copies > 1").isEmpty():
        return hashed_df, key_counts_df.drop("copies")
    duplicate_keys_df = corpus.store(key_counts_df.filter("copies > 1"))
    duplicates_df = (
        lookup(hashed_df, duplicate_keys_df, "draw", "left_semi")
        .groupBy(hashed_df.columns)
        .agg(copy_count)
    )
    return (
        lookup(hashed_df, duplicate_keys_df, "draw", "left_anti").unionByName(
            _explode_duplicates(duplicates_df)
        ),
        key_counts_df.filter("copies = 1")
        .drop("copies")
        .unionByName(_explode_duplicates(duplicate_keys_df)),
    )


def _explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times with distinct random keys, spreading the copies across tasks."""
    last_index = F.col("copies") - 1
    chunk_start = F.col("first")
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
    num_partitions = corpus.get_shuffle_partitions(counts_df.sparkSession)
    chunks_df = counts_df.withColumn("first", chunk_starts).repartition(
        num_partitions, "draw", "first"
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _COPIES_PER_RUN - 1, last_index))
    )
    copies_df = chunks_df.withColumn("copy", copy_index).withColumn(
        "draw", F.xxhash64("draw", "copy")
    )
    return copies_df.drop("copies", "first", "copy")


def _to_hashable(field: StructField) -> Column:
    """Add a null flag and cast maps to strings, since `xxhash64` skips nulls and rejects maps."""
    value = F.col(field.name)
    has_map = "map<" in field.dataType.simpleString()
    return F.struct(value.isNull(), value.cast("string") if has_map else value)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _assign_lanes(df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    """Add each row's `rank` in its permuted block, and the `lane` whose rank range contains it.

    Marker rows holding the first rank of each range are unioned with the data to avoid a join.
    """
    block_window = Window.partitionBy("block")
    start_rank = F.sum("count").over(block_window.orderBy("lane")) - F.col("count")
    markers_df = corpus.store(
        matrix_df.select("block", "lane", start_rank.alias("first"))
    )
    rank = F.row_number().over(block_window.orderBy(F.asc_nulls_last("draw"))) - 1
    ranked_df = union_all([df, markers_df]).withColumn(
        "rank", F.coalesce("first", rank)
    )
    lane = F.max("lane").over(block_window.orderBy("rank"))
    return ranked_df.withColumn("lane", lane).filter("first IS NULL")
