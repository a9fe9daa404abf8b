"""Scale partition counts with input size to keep task sizes bounded."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partition size settings for file scans and shuffle reads, mapped to Spark's defaults.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Shuffle data is about twice the size of the compressed input files.
_PARTITIONS_PER_SPLIT = 2

_lock = threading.Lock()
_active_scopes: list[SparkSession] = []
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(*scans: DataFrame, megabytes: int = 32) -> Iterator[None]:
    """Limit each task's input to about `megabytes` for actions run within this context.

    AQE coalesces small shuffle partitions but doesn't add any, so with a fixed partition count,
    tasks grow with the input until they spill. This scales the count with the largest of `scans`.
    Unlike repartitioning, it preserves partial aggregation and skew join handling.

    Contexts may overlap, even across threads. Settings are restored when the last one exits.
    """
    spark = scans[0].sparkSession
    conf = spark.conf
    with _lock:
        if spark not in _active_scopes:
            overridden_keys = (*_PARTITION_SIZE_SETTINGS, _INITIAL_PARTITIONS_SETTING)
            _original_settings[spark] = {
                key: conf.get(key, None) for key in overridden_keys
            }
        _active_scopes.append(spark)
    try:
        with _lock:
            for key, default in _PARTITION_SIZE_SETTINGS.items():
                current_bytes = _parse_bytes(conf.get(key, None) or default)
                conf.set(key, min(current_bytes, megabytes << 20))
        num_splits = max(scan_df.rdd.getNumPartitions() for scan_df in scans)
        with _lock:
            current_partitions = conf.get(
                _INITIAL_PARTITIONS_SETTING, None
            ) or conf.get("spark.sql.shuffle.partitions")
            conf.set(
                _INITIAL_PARTITIONS_SETTING,
                max(int(current_partitions), num_splits * _PARTITIONS_PER_SPLIT),
            )
        yield
    finally:
        with _lock:
            _active_scopes.remove(spark)
            if spark not in _active_scopes:
                _restore_settings(spark)


def _restore_settings(spark: SparkSession) -> None:
    for key, value in _original_settings.pop(spark).items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)
