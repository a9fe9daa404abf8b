"""Table partitioning: facts are partitioned by month, and dimensions by a hash of their key.

Each month or bucket is a Spark partition folder, so jobs can prune the partitions they don't need.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import UNDATED, month_label
from trastienda.operators.lookups import join_parent
from trastienda.schemas.model import Table
from trastienda.schemas.stored import STORED_TABLES

MONTH = "month"
BUCKET = "bucket"

# Matches a data folder or file relative to the warehouse root. Captures folder and partition value.
_DATA_PATH_PATTERN = r"(data/\w+/\w+(?:/\w+=([^/]+))?)(?:/[^/]+\.parquet)?$"

Partitions = Collection[str] | None


def with_month(
    df: DataFrame, fact_table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add the `MONTH` partition column to facts. Line items join their headers to get the date."""
    if MONTH in df.columns or not fact_table.dated_by:
        return df
    if fact_table.dated_by not in df.columns:
        foreign_key = fact_table.header_link
        headers_df = read_table(STORED_TABLES[foreign_key.parent])
        df = join_parent(
            df,
            headers_df,
            foreign_key.name,
            **{fact_table.dated_by: fact_table.dated_by},
        )
    return df.withColumn(MONTH, month_label(fact_table.dated_by))


def get_line_partitions(months: Collection[str]) -> set[str]:
    """Return the partitions that may contain line items for headers in `months`.

    Line items that arrived before their header are in the undated partition.
    """
    return {*months, UNDATED}


def compute_bucket(dimension: Table, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(dimension.bucketed_by), num_buckets).cast("string")


def folder_of(path: str) -> str:
    return re.search(_DATA_PATH_PATTERN, path)[1]


def part_of(path: str) -> str | None:
    return re.search(_DATA_PATH_PATTERN, path)[2]


def prune_paths(paths: Sequence[str], partitions: Partitions) -> list[str]:
    """Return the paths that may contain rows in `partitions`, or all paths if it is None."""
    return [
        path
        for path in paths
        if partitions is None or part_of(path) in (None, *partitions)
    ]


def get_file_location_columns() -> tuple[Column, Column, Column]:
    """Return the file path, folder and partition value columns for a warehouse file scan."""
    path, folder, partition = (
        F.regexp_extract("_metadata.file_path", _DATA_PATH_PATTERN, n) for n in range(3)
    )
    return path, folder, F.nullif(partition, F.lit(""))


def get_bloom_filter_options(table: Table) -> dict[str, str]:
    """Return Parquet Bloom filter options that let document number lookups skip files.

    Min/max statistics aren't enough, as late-arriving documents make the files' ranges overlap.
    """
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in (
        field.name for field in table.fields[1:] if field.unique and table.dated_by
    ):
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        # Each candidate is half the size of the previous one, so small files get small filters.
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "11"
    return options
