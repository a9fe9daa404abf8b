"""Read a folder of .xlsx workbooks as one table, processing files in parallel."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trastienda.errors import InputError
from trastienda.schemas.model import DATE, Table
from trastienda.sources import xlsx_cells
from trastienda.sources.cells import ABSENT, RawInput, get_header_aliases, cast_cells

# Pickle the parser by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(xlsx_cells)

# Excludes the `~$name.xlsx` lock files that Excel creates for open workbooks.
_WORKBOOK_GLOB = "[!~]*.[xX][lL][sS][xX]"
_ROWS_PER_BATCH = 10_000


def scan_workbooks(spark: SparkSession, path: str, table: Table) -> RawInput:
    """Read the first sheet of each workbook, matching columns by the names in its header row.

    If a workbook is unreadable or lacks a required column, the job fails with an error naming it.
    Empty strings are read as null.
    """
    workbooks_df = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter=_WORKBOOK_GLOB,
        recursiveFileLookup=True,
    )
    _ensure_no_empty_files(workbooks_df, path)

    header_aliases = get_header_aliases(table)
    columns = table.columns
    required_columns = [field.name for field in table.fields if not field.optional]
    date_columns = {field.name for field in table.fields if field.type == DATE}
    arrow_schema = pa.schema(
        [(name, pa.string()) for name in (*columns, "_file", "_ragged")]
        + [("_row", pa.int64()), (ABSENT, pa.list_(pa.string()))]
    )

    def parse_workbook(file_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        found_columns, records = xlsx_cells.read_records(
            content, header_aliases, date_columns
        )
        if missing := [
            column for column in required_columns if column not in found_columns
        ]:
            raise ValueError(f"it lacks the required columns {', '.join(missing)}")
        metadata = {
            "_file": file_path,
            ABSENT: [column for column in columns if column not in found_columns],
        }
        rows = (
            {**record, **metadata, "_row": index}
            for index, record in enumerate(records)
        )
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from parse_workbook(file_path.as_py(), content.as_py())
                except Exception as error:
                    raise ValueError(
                        f"unreadable workbook {file_path}: {error!r}"
                    ) from error

    cells_df = workbooks_df.select("path", "content").mapInArrow(
        parse_workbooks, from_arrow_schema(arrow_schema)
    )
    return cast_cells(cells_df.withColumn("_block", F.lit(0)), table)


def _ensure_no_empty_files(workbooks_df: DataFrame, path: str) -> None:
    """Fail if there are no workbooks or any is zero bytes, which Spark lists but silently skips."""
    input_files = set(workbooks_df.inputFiles())
    if not input_files:
        raise InputError(f"{path} holds no .xlsx workbook")
    if workbooks_df.count() < len(input_files):
        scanned_names = {
            row[0] for row in workbooks_df.select("_metadata.file_name").collect()
        }
        empty_files = sorted(
            uri for uri in input_files if uri.rpartition("/")[2] not in scanned_names
        )
        raise InputError(
            f"unreadable workbook {', '.join(empty_files) or 'in ' + path}: it is empty"
        )
