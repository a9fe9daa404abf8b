"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from trastienda.errors import InputError

# Everything Spark writes to an output folder: data files, markers, checksums and partitions.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.+|_SUCCESS|_temporary|\..+\.crc|\.spark-staging-.+|\w+=.+"
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def literal_path(uri: str) -> str:
    """Decode a file URI reported by a scan and escape its glob characters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_path_number(spark: SparkSession, build_path: Callable[[int], str]) -> int:
    """Return the highest existing path number, or 0, using exponential search to avoid a listing.

    Paths must be numbered consecutively from 1.
    """
    upper_bound = 1
    while exists(spark, build_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not exists(spark, build_path(n))
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it when the context exits."""
    folder = join(parent, f"temporary-{uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    folder = join(parent, f"trastienda-{uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, filename: str, text: str
) -> bool:
    """Atomically create `folder` with one text file. Return False if another writer did so first.

    This renames a staging folder rather than a file. On a local filesystem, a file rename would
    silently overwrite another writer's file, but a folder rename never replaces a non-empty folder.
    """
    fs, target_path = _get_filesystem_and_path(spark, folder)
    staging_folder = join(
        qualify_path(spark, folder).rpartition("/")[0], f"_draft-{uuid4().hex}"
    )
    _, staging_file = _get_filesystem_and_path(spark, join(staging_folder, filename))
    stream = fs.create(staging_file, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path):
        return False
    fs.rename(staging_file.getParent(), target_path)
    # Reading back detects a concurrent write, and raises if the rename failed for another reason.
    return read_text(spark, join(folder, filename)) == text


def ensure_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise `InputError` if the folder contains anything other than previous Spark output.

    Overwriting deletes the folder's entire contents, so a mistyped path must fail the job.
    """
    unexpected_names = [
        name
        for name in list_names(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise InputError(
            f"{folder} isn't an earlier output: it holds {unexpected_names[0]}"
        )
