"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trastienda.errors import WarehouseError
from trastienda.session import is_local
from trastienda.sources import files
from trastienda.sources.outputs import COMPACT_CODEC, write_table

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise WarehouseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    with _lock:
        if shared_folder not in _application_folders:
            _application_folders[shared_folder] = files.make_application_folder(
                spark, shared_folder
            )
        return _application_folders[shared_folder]


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors.

    It is cleaned up when the enclosing `scratch_scope` exits, or else when the application ends.
    """
    return files.join(
        _scope_folder.get() or _get_application_folder(spark), f"{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Required for long-running applications."""
    with files.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. It also gives downstream steps column pruning
    and accurate size statistics for join planning.
    """
    path = make_scratch_path(rows.sparkSession, "table")
    return write_table(rows, path, *partition_by, codec=COMPACT_CODEC)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
