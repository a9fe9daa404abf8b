"""A single entry point for reading raw inputs in CSV, Excel or Parquet format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.errors import InputError
from trastienda.schemas.model import Table
from trastienda.sources import files
from trastienda.sources.cells import RawInput
from trastienda.sources.csv_files import scan_csv
from trastienda.sources.parquet_files import scan_parquet
from trastienda.sources.workbooks import scan_workbooks

_FORMATS = ("parquet", "csv", "xlsx")


def read_raw(spark: SparkSession, path: str, table: Table) -> RawInput:
    """Read a file or folder, matching columns by name and casting them to the table's schema."""
    if not files.exists(spark, path):
        raise InputError(f"the input {path} doesn't exist")
    file_format = (
        _get_extension(path)
        if _get_extension(path) in _FORMATS
        else _detect_folder_format(spark, path)
    )
    if file_format == "xlsx":
        return scan_workbooks(spark, path, table)
    if file_format == "csv":
        return scan_csv(spark, path, table)
    return scan_parquet(spark, path, table)


def read_raw_strict(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Like `read_raw`, but fail on any malformed row to avoid partial results."""
    return read_raw(spark, path, table).whole(table.name)


def find_raw_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the path of the raw input named after the table, with or without an extension."""
    for name in (*(f"{table.name}.{extension}" for extension in _FORMATS), table.name):
        if files.exists(spark, files.join(folder, name)):
            return files.join(folder, name)
    raise InputError(f"{folder} holds no input named {table.name}")


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the files' paths, sizes and modification times."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest_df = files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    )
    return digest_df.first()[0] or "empty"


def _get_extension(path: str) -> str:
    return path.rstrip("/").lower().removesuffix(".gz").rpartition(".")[2]


def _detect_folder_format(spark: SparkSession, folder: str) -> str:
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    formats = {_get_extension(uri) for uri in files_df.inputFiles()}.intersection(
        _FORMATS
    )
    if len(formats) != 1:
        raise InputError(
            f"{folder} must hold files of just one of the formats {_FORMATS}"
        )
    return formats.pop()
