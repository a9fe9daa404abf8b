"""Load a large point-of-sale export by month, so a failure loses at most one month's work."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.times import month_label
from trastienda.operators.lookups import join_parent
from trastienda.plans.loading.documents import LOADED, DocumentLoad, after_committed
from trastienda.plans.loading.sales import TICKETS, trial_staged_sales
from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import Table
from trastienda.schemas.staged import STAGED_SALE_LINES, STAGED_TICKETS
from trastienda.schemas.stored import SALE_HEADERS, SALE_LINES, STORED_TABLES
from trastienda.session import run_concurrently
from trastienda.sizing import bounded_tasks
from trastienda.sources import files
from trastienda.sources.outputs import COMPACT_CODEC, write_table
from trastienda.sources.raw_inputs import fingerprint_files
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Transaction, Warehouse

_SALES_TABLES = (SALE_HEADERS, SALE_LINES)
# Months are committed sequentially, so split each into chunks small enough to use many cores.
_CHUNK_MEGABYTES = 8


@dataclass
class _MonthlyLoadPlan:
    """Validated rows with assigned ids, saved in the staging directory and partitioned by month.

    Attributes:
        schemas: The DDL schemas of the headers and lines, keyed by table name.
        holds_for: Fingerprint of the staged lines and warehouse tables for which the remaining
            months are valid.
    """

    months: list[str]
    folder: str
    schemas: dict[str, str]
    numbered_after: list[int]
    holds_for: str | None = None

    def path(self, staging: Staging, table: Table) -> str:
        return files.join(staging.folder, "planned", self.folder, table.name)

    def is_stored(self, staging: Staging) -> bool:
        markers = (
            files.join(self.path(staging, table), "_SUCCESS") for table in _SALES_TABLES
        )
        return all(files.exists(staging.spark, marker) for marker in markers)

    def read(self, staging: Staging, table: Table) -> DataFrame:
        reader = staging.spark.read.schema(self.schemas[table.name])
        return reader.parquet(self.path(staging, table))

    def write(self, staging: Staging, table: Table, df: DataFrame) -> None:
        df = df.select("month", *table.columns)
        write_table(df, self.path(staging, table), "month", codec=COMPACT_CODEC)
        self.schemas[table.name] = ", ".join(map(" ".join, df.dtypes))


def _plan_months(
    staging: Staging, warehouse: Warehouse, committed: list[str]
) -> _MonthlyLoadPlan:
    staged = staging.read(STAGED_TICKETS).withColumn("month", month_label("sold_at"))
    pending = staged.filter(~F.col("month").isin(committed))
    load = DocumentLoad(TICKETS, pending, staging.read(STAGED_SALE_LINES), warehouse)
    months = sorted(
        row.month for row in load.documents.select("month").distinct().collect()
    )
    plan = _MonthlyLoadPlan(months, uuid4().hex, {}, list(load.numbered_after))
    accepted = load.with_lines(load.with_outcome(LOADED))
    writes = [
        partial(plan.write, staging, *args) for args in zip(_SALES_TABLES, accepted)
    ]
    # A restart plans only the remaining months, so keep the first run's full quarantine output.
    if not committed:
        writes.append(partial(load.quarantine, staging))
    if months:
        with bounded_tasks(load.lines, megabytes=_CHUNK_MEGABYTES):
            run_concurrently(staging.spark, *writes)
    return plan


def append_sales_by_month(
    staging: Staging,
    warehouse: Warehouse,
    on_progress: Callable[[float], None] | None = None,
) -> Report:
    """Load the staged tickets in one commit per calendar month, skipping committed months.

    Progress is checkpointed per staged batch, so late-arriving tickets in a later batch are still
    loaded. A restart reuses the validated rows unless the sales or a table they reference have
    changed since. `on_progress` is called with the fraction of months started, between writing
    each month's headers and its lines.
    """
    batch_key = f"{TICKETS.job}/{fingerprint_files(staging.spark, staging.path(STAGED_TICKETS))}"
    lines_fingerprint = fingerprint_files(
        staging.spark, staging.path(STAGED_SALE_LINES)
    )
    parents = [
        STORED_TABLES[name]
        for table in _SALES_TABLES
        for name in warehouse.declared(table).parents
    ]

    def fingerprint_state(transaction: Transaction) -> str:
        return f"{lines_fingerprint}/{transaction.state_of([*_SALES_TABLES, *parents])}"

    committed = warehouse.notes.get(batch_key, [])
    saved = warehouse.notes.get(f"{batch_key}/plan")
    plan = (
        _MonthlyLoadPlan(**saved)
        if saved
        else _plan_months(staging, warehouse, committed)
    )
    months = [month for month in plan.months if month not in committed]
    if months:
        is_current = plan.holds_for in (
            None,
            fingerprint_state(warehouse.transaction()),
        )
        if not (is_current and plan.is_stored(staging)):
            plan = _plan_months(staging, warehouse, committed)
        planned_dfs = [plan.read(staging, table) for table in _SALES_TABLES]
        for num_started, month in enumerate(months, start=1):
            month_dfs = (df.filter(F.col("month") == month) for df in planned_dfs)
            headers, lines = after_committed(
                TICKETS, *month_dfs, plan.numbered_after, warehouse
            )
            with warehouse.transaction(rebalance=False) as transaction:
                transaction.append(SALE_HEADERS, headers)
                if on_progress:
                    on_progress(num_started / len(months))
                transaction.append(SALE_LINES, lines)
                plan.holds_for = fingerprint_state(transaction)
                transaction.note(batch_key, [*committed, *months[:num_started]])
                transaction.note(f"{batch_key}/plan", asdict(plan))
    return report("load_sales_by_month", skipped_months=committed, loaded_months=months)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash when testing recovery."""


def resume_sales_load(
    spark: SparkSession, data_dir: str, stop_at: float = 0.5
) -> DataFrame:
    """Simulate a crash and recovery, and return the sale lines added to the warehouse.

    The monthly load is interrupted between writing a month's headers and its lines once the
    fraction of months started reaches `stop_at`. It is then resumed, and finally rerun in full.
    """
    tables = Tables(spark, data_dir)
    staging = trial_staged_sales(tables)
    root = tables.trial_warehouse().root

    def inject_failure(progress: float) -> None:
        if progress >= stop_at:
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        append_sales_by_month(staging, Warehouse(spark, root), inject_failure)
    append_sales_by_month(staging, Warehouse(spark, root))
    append_sales_by_month(staging, Warehouse(spark, root))

    warehouse = Warehouse(spark, root)
    lines = warehouse.read_own(SALE_LINES)
    headers = warehouse.read_own(SALE_HEADERS)
    header_cols = {
        "ticket_nro": "ticket_nro",
        "sold_at": "fecha_hora",
        "customer_id": "cliente_id",
    }
    return join_parent(lines, headers, "venta_id", **header_cols).selectExpr(
        "seq_origen AS seq",
        *header_cols,
        "variante_id AS variant_id",
        "cantidad AS quantity",
        "precio_unitario_cobrado AS unit_price",
        "costo_unitario_historico AS unit_cost",
        "subtotal",
        "promocion_id AS promotion_id",
        "venta_id AS sale_id",
        "id AS line_id",
    )
