"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

import csv
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.errors import InputError
from trastienda.functions.aggregates import first_non_null
from trastienda.functions.rules import any_of
from trastienda.operators.frames import union_all
from trastienda.schemas.model import TIME, Table
from trastienda.sources import files
from trastienda.sources.cells import (
    ABSENT,
    RawInput,
    locate_columns,
    get_scan_position_columns,
    cast_cells,
)
from trastienda.sources.csv_records import count_quotes, split_records
from trastienda.sources.outputs import observe_row_count

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small because `read_csv` reads each file in a single task.
_MAX_ROWS_PER_FILE = 1_000_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compress: bool = False) -> int:
    """Write a CSV folder, overwriting any previous output, and return the row count.

    Nulls are written as empty fields and empty strings as `""`, as in PostgreSQL's CSV format.
    """
    files.ensure_replaceable(df.sparkSession, path)
    # The writer's default format would truncate timestamps to milliseconds.
    timestamp_columns = [field.name for field in df.schema if field.dataType == TIME]
    df, observation = observe_row_count(
        df.withColumns({n: F.col(n).cast("string") for n in timestamp_columns})
    )
    options = _DIALECT | _FAST_GZIP_OPTIONS if compress else _DIALECT
    df.write.mode("overwrite").options(
        **options, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    ).csv(path)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_strings: bool = True
) -> DataFrame:
    """Read a completed `write_csv` output, failing on a header mismatch or malformed value."""
    if not files.exists(spark, files.join(path, "_SUCCESS")):
        raise InputError(f"{path} is missing or was not written to the end")
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if keep_empty_strings:
        # Empty fields are null regardless of `nullValue`; with the default, `""` is null too.
        reader = reader.option("nullValue", uuid4().hex)
    return reader.schema(schema).csv(path)


def scan_csv(spark: SparkSession, path: str, table: Table) -> RawInput:
    """Read CSV files from external systems, resolving columns from each file's header.

    Files may reorder columns, add extra ones and omit optional ones. Empty strings are read as
    null. Large files are split across tasks, even if they contain multiline values.
    """
    layout_dfs = [
        _read_layout(spark, table, layout)
        for layout in _find_layouts(spark, path, table)
    ]
    return cast_cells(union_all(layout_dfs), table)


def _find_layouts(spark: SparkSession, path: str, table: Table) -> list[Row]:
    """Group files by `header`, `line_breaks` and `is_split`.

    The result collected to the driver is no larger than Spark's own file listing.
    """
    lines_df = spark.read.option("recursiveFileLookup", True).text(path)
    required_field = next(field for field in table.fields if not field.optional)
    has_field_name = any_of(
        F.lower("value").contains(name)
        for name in (required_field.name, *required_field.aliases)
    )
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & has_field_name
    has_unbalanced_quotes = count_quotes("value").bitwiseAND(1) == 1
    # Ordinary data lines match neither condition, so they are dropped before the aggregation.
    candidates_df = lines_df.filter(is_header_candidate | has_unbalanced_quotes).select(
        F.when(is_header_candidate, F.col("value")).alias("header"),
        has_unbalanced_quotes.alias("is_open"),
        F.expr("_metadata.file_block_length < _metadata.file_size").alias("is_split"),
        *get_scan_position_columns(),
    )
    layouts = (
        candidates_df.groupBy("_file")
        .agg(
            first_non_null("header", "_row").alias("header"),
            F.bool_or("is_open").alias("line_breaks"),
            F.bool_or(F.expr("is_open AND is_split")).alias("is_split"),
        )
        .filter("header IS NOT NULL")
        .groupBy("header", "line_breaks", "is_split")
        .agg(F.sort_array(F.collect_list("_file")).alias("uris"))
        .collect()
    )
    input_paths = {urlsplit(uri).path for uri in lines_df.inputFiles()}
    headerless_paths = input_paths - {
        urlsplit(uri).path for layout in layouts for uri in layout.uris
    }
    if headerless_paths or not input_paths:
        raise InputError(
            f"{min(headerless_paths, default=path)} has no header that names {required_field.name}"
        )
    return layouts


def _read_layout(spark: SparkSession, table: Table, layout: Row) -> DataFrame:
    header_names = next(csv.reader([layout.header.removeprefix("\ufeff")]))
    positions = locate_columns(header_names, table, layout.uris[0])
    names_by_position = {position: name for name, position in positions.items()}
    columns = [
        names_by_position.get(position, f"_extra{position}")
        for position in range(len(header_names))
    ]
    schema = ", ".join(f"{name} STRING" for name in (*columns, "_ragged"))
    options = {
        **_DIALECT,
        "columnNameOfCorruptRecord": "_ragged",
        "columnPruning": False,
    }

    scans, uris = [], layout.uris
    if layout.is_split:
        records_df, uris = split_records(spark, uris)
        parsed_df = records_df.withColumn(
            "record", F.from_csv("record", schema, options)
        )
        flattened_df = parsed_df.select(
            "record.*", "as_given", "_file", "_block", "_row"
        )
        scans.append(
            flattened_df.withColumn("_ragged", F.expr("nvl2(_ragged, as_given, NULL)"))
        )
    if uris:
        reader = spark.read.options(**options, multiLine=layout.line_breaks).schema(
            schema
        )
        scan_df = reader.csv([files.literal_path(uri) for uri in uris])
        scans.append(scan_df.select("*", *get_scan_position_columns()))

    missing_columns = [name for name in table.columns if name not in positions]
    return union_all(scans).select(
        *positions,
        *(F.lit(None).cast("string").alias(name) for name in missing_columns),
        F.lit(missing_columns).cast("array<string>").alias(ABSENT),
        *("_ragged", "_file", "_block", "_row"),
    )
