import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.shop import DEFAULT_ROWS, write_tables
from trastienda.operators.ordered import MIN_SLICE_ROWS_SETTING
from trastienda.session import build_session
from trastienda.sources.staging import Staging
from trastienda.sources.warehouse import Transaction, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # On inputs this small, code generation takes far longer than interpreted execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        # Limit UI history, since thousands of completed jobs would fill the small default heap.
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def thin_slices(configure) -> None:
    """Lower the minimum slice size so a group of a few dozen rows is split as a skewed group."""
    configure({MIN_SLICE_ROWS_SETTING: "5"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {table.snapshot_name: [] for table in DEFAULT_ROWS}
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def shop(tmp_path) -> Callable[..., str]:
    """Return a factory that writes a minimal shop dataset, with row overrides by table name."""
    counter = count()
    return lambda **overrides: write_tables(
        tmp_path / f"shop{next(counter)}", overrides
    )


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    return Staging(spark, str(tmp_path / "staging"))


@pytest.fixture
def warehouse_on(spark, tmp_path) -> Callable[[str], Warehouse]:
    return lambda data_dir: Warehouse(spark, str(tmp_path / "warehouse")).inherit(
        data_dir
    )


@pytest.fixture
def break_appends(monkeypatch):
    """Return a function that makes appends to a given table fail until `monkeypatch.undo()`."""
    original_append = Transaction.append

    def inject_failure(failing_table) -> None:
        def append_or_fail(self, table, rows):
            if table is failing_table:
                raise OSError("disk full")
            return original_append(self, table, rows)

        monkeypatch.setattr(Transaction, "append", append_or_fail)

    return inject_failure
