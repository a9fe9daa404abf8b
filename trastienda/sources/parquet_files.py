"""Read Parquet files with differing schemas, using the schema in each file's footer.

Executors read the footers and group the files by schema. Each group is read with a regular scan,
so predicate pushdown and column pruning still apply.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trastienda.operators.frames import empty_frame, union_all
from trastienda.schemas.model import Table
from trastienda.session import run_concurrently
from trastienda.sources import files
from trastienda.sources.cells import (
    ABSENT,
    RawInput,
    build_column_expressions,
    get_header_aliases,
    locate_columns,
    add_row_numbers_by_file,
    with_optional_columns,
)

_POSITION_EXPRESSIONS = (
    "_metadata.file_path AS _file",
    "0 AS _block",
    "_metadata.row_index AS _row",
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FOOTERS_PER_TASK = 64


def scan_parquet(spark: SparkSession, path: str, table: Table) -> RawInput:
    """Read a file or folder, resolving columns by name. Renumber all rows if any file lacks `seq`.

    A missing required column raises an error naming the file before any rows are read.
    """
    source_df = spark.read.parquet(path)
    groups = group_by_layout(spark, source_df.inputFiles())
    if len(groups) > 1:
        scans = _scan_groups(spark, groups, basePath=path)
    else:
        scans = {groups[0][0] if groups else path: source_df}
    numbered_dfs, unnumbered_dfs = _select_declared_columns(scans, table)
    df = union_all(numbered_dfs + unnumbered_dfs)
    df = add_row_numbers_by_file(df, "seq") if unnumbered_dfs else df
    return RawInput(df.select(*table.columns, ABSENT))


def read_new_files(
    spark: SparkSession, uris: Sequence[str], table: Table, after: int
) -> DataFrame:
    """Read a micro-batch's files like `scan_parquet`. Generated `seq` starts at `after + 1`."""
    if not uris:
        return with_optional_columns(empty_frame(spark, table.schema), table)
    numbered_dfs, unnumbered_dfs = _select_declared_columns(
        _scan_groups(spark, group_by_layout(spark, uris)), table
    )
    if unnumbered_dfs:
        df = add_row_numbers_by_file(union_all(unnumbered_dfs), "seq")
        numbered_dfs.append(df.withColumn("seq", F.col("seq") + after))
    return union_all(numbered_dfs).select(*table.columns, ABSENT)


def stream_file_uris(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the `uri` of each new file in `inbox` without opening the files."""
    listing_df = spark.readStream.load(inbox, "binaryFile", _BINARY_FILE_SCHEMA)
    return listing_df.selectExpr("_metadata.file_path AS uri")


def stream_rows(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream incoming rows with their source file's `uri`, for jobs with per-row state.

    Files must use the declared types. Missing columns are read as null, so validate each
    micro-batch's files with `ensure_columns` before using its rows.
    """
    aliases = get_header_aliases(table)
    schema = StructType(
        [StructField(alias, table[name].type) for alias, name in aliases.items()]
    )
    columns = [
        F.coalesce(field.name, *field.aliases).alias(field.name)
        for field in table.fields
    ]
    stream_df = spark.readStream.schema(schema).parquet(inbox)
    return stream_df.select(*columns, F.col("_metadata.file_path").alias("uri"))


def ensure_columns(spark: SparkSession, uris: Sequence[str], table: Table) -> None:
    """Raise `InputError` naming the file if `stream_rows` can't resolve a required column in it."""
    for uri, scan_df in _scan_groups(spark, group_by_layout(spark, uris)).items():
        locate_columns(
            [name for name in scan_df.columns if name == name.strip()], table, uri
        )


def group_by_layout(spark: SparkSession, uris: Sequence[str]) -> list[list[str]]:
    """Group files by the schema in their Parquet footers.

    A file that PyArrow can't open, e.g. on a filesystem only Spark supports, gets its own group.
    """
    if len(uris) < 2:
        return [[uri] for uri in uris]

    def read_schema_key(uri: str) -> bytes:
        try:
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            schema = pq.read_schema(path, filesystem=fs)
        except (OSError, pa.ArrowException):
            return uri.encode()
        return schema.remove_metadata().serialize().to_pybytes()

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_keys = pa.array(
                map(read_schema_key, batch["uri"].to_pylist()), pa.binary()
            )
            yield batch.append_column("layout", schema_keys)

    uris_df = spark.createDataFrame(pa.table({"uri": list(uris)}))
    repartitioned_df = uris_df.repartition(len(uris) // _FOOTERS_PER_TASK + 1)
    files_by_schema = repartitioned_df.mapInArrow(
        read_footers, "uri string, layout binary"
    ).groupBy("layout")
    return sorted(
        group
        for _, group in files_by_schema.agg(
            F.sort_array(F.collect_list("uri"))
        ).collect()
    )


def _scan_groups(
    spark: SparkSession, groups: Sequence[Sequence[str]], **options: str
) -> dict[str, DataFrame]:
    """Merge groups by Spark schema and return one scan per schema, keyed by its first file URI."""

    def read_files(uris: Sequence[str]) -> DataFrame:
        return spark.read.options(**options).parquet(*map(files.literal_path, uris))

    scans, groups_by_schema = {}, defaultdict(list)
    for uris, df in zip(
        groups,
        run_concurrently(spark, *(partial(read_files, group) for group in groups)),
    ):
        scans[df.schema] = df
        groups_by_schema[df.schema].append(uris)
    return {
        uri_groups[0][0]: (
            scans[schema]
            if len(uri_groups) == 1
            else read_files(list(chain(*uri_groups)))
        )
        for schema, uri_groups in groups_by_schema.items()
    }


def _select_declared_columns(
    scans: dict[str, DataFrame], table: Table
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Project each scan to the table's columns, `ABSENT` and `_POSITION_EXPRESSIONS`.

    Returns two lists: the scans that don't need a generated `seq`, and those that do.
    """
    numbered_dfs, unnumbered_dfs = [], []
    for source, scan_df in scans.items():
        column_exprs = build_column_expressions(scan_df, table, source)
        missing_columns = [name for name in table.columns if name not in column_exprs]
        null_exprs = [
            f"CAST(NULL AS {table[name].type.simpleString()}) AS {name}"
            for name in missing_columns
        ]
        absent_expr = (
            f"CAST(array({', '.join(map(repr, missing_columns))}) AS ARRAY<STRING>)"
        )
        # An ingested table already records the columns missing from its original source files.
        if ABSENT in scan_df.columns:
            absent_expr = f"array_union(coalesce({ABSENT}, array()), {absent_expr})"
        df = scan_df.selectExpr(
            *column_exprs.values(),
            *null_exprs,
            f"{absent_expr} AS {ABSENT}",
            *_POSITION_EXPRESSIONS,
        )
        (unnumbered_dfs if "seq" in missing_columns else numbered_dfs).append(df)
    return numbered_dfs, unnumbered_dfs
