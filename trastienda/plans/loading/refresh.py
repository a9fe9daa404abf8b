"""End-to-end warehouse refresh: transform and load every raw input."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.plans.loading.create import describe_tables
from trastienda.plans.loading.customers import upsert_customers
from trastienda.plans.loading.geography import add_geography
from trastienda.plans.loading.products import upsert_products
from trastienda.plans.loading.purchases import append_purchases
from trastienda.plans.loading.sales import append_sales
from trastienda.plans.loading.variants import upsert_variants
from trastienda.plans.reporting import Report
from trastienda.plans.staging.customers import stage_customers
from trastienda.plans.staging.products import stage_products
from trastienda.plans.staging.purchases import stage_purchases
from trastienda.plans.staging.sales import stage_sales
from trastienda.plans.staging.variants import stage_variants
from trastienda.schemas import raw, stored
from trastienda.session import run_concurrently
from trastienda.sources.raw_inputs import find_raw_path, fingerprint_files
from trastienda.sources.scratch import scratch_scope
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

Step = Callable[[], Report]

REFRESHED_TABLES = (
    stored.PROVINCES,
    stored.LOCALITIES,
    stored.CUSTOMERS,
    stored.PRODUCTS,
    stored.VARIANTS,
    stored.PURCHASE_HEADERS,
    stored.PURCHASE_LINES,
    stored.SALE_HEADERS,
    stored.SALE_LINES,
)


class _RefreshRun:
    """A resumable refresh of one set of input files. Each load method returns its metrics."""

    def __init__(
        self, raw_dir: str, staging: Staging, warehouse: Warehouse, strict: bool
    ):
        self.staging = staging
        self.warehouse = warehouse
        self.strict = strict
        self.paths = {
            table: find_raw_path(staging.spark, raw_dir, table)
            for table in raw.RAW_INPUTS
        }
        self.name = f"refresh/{fingerprint_files(staging.spark, *self.paths.values())}"

    def record_of(self, step: Step) -> str:
        return f"{self.name}/{step.__name__}"

    def once(self, step: Step) -> Report:
        """Run a step and record its metrics, or return the recorded ones if it already completed."""
        idempotency_key = self.record_of(step)
        if idempotency_key in self.warehouse.notes:
            return self.warehouse.notes[idempotency_key]
        with scratch_scope(
            self.staging.spark
        ), self.warehouse.transaction() as transaction:
            metrics = step()
            transaction.note(idempotency_key, metrics)
        return metrics

    def start(self) -> Report:
        return {"last_locality_id": self.warehouse.last_id(stored.LOCALITIES)}

    def geography(self) -> Report:
        return add_geography(
            self.paths[raw.GEO_RESPONSES], self.staging, self.warehouse
        )

    def customers(self) -> Report:
        stage_customers(self.paths[raw.CUSTOMER_SHEET], self.staging)
        # The customer sheet predates this run, so it can't reference localities the run adds.
        last_locality_id = self.once(self.start)["last_locality_id"]
        idempotency_key = self.record_of(self.customers)
        return upsert_customers(
            self.staging, self.warehouse, self.strict, last_locality_id, idempotency_key
        ).report

    def products(self) -> Report:
        stage_products(self.paths[raw.PRODUCT_MASTER], self.staging, self.warehouse)
        return upsert_products(self.staging, self.warehouse, self.strict).report

    def variants(self) -> Report:
        self.once(self.products)
        stage_variants(self.paths[raw.PRODUCT_MASTER], self.staging, self.warehouse)
        return upsert_variants(self.staging, self.warehouse, self.strict).report

    def stage_facts(self) -> None:
        """Stage the fact exports that aren't loaded yet. This doesn't depend on any dimension."""
        inputs = {
            self.record_of(self.purchases): (stage_purchases, raw.PURCHASE_EXPORT),
            self.record_of(self.sales): (stage_sales, raw.POS_EXPORT),
        }
        staging_tasks = [
            partial(stage_fn, self.paths[table], self.staging)
            for idempotency_key, (stage_fn, table) in inputs.items()
            if idempotency_key not in self.warehouse.notes
        ]
        run_concurrently(self.staging.spark, *staging_tasks)

    def purchases(self) -> Report:
        return append_purchases(self.staging, self.warehouse, self.strict).report

    def sales(self) -> Report:
        return append_sales(self.staging, self.warehouse, self.strict).report


def refresh(
    raw_dir: str, staging: Staging, warehouse: Warehouse, strict: bool = False
) -> Report:
    """Stage and load the five raw inputs in `raw_dir`, and return each load's metrics.

    Dimensions load first, concurrently, followed by purchases and sales. A failure stops the run
    before any downstream step starts. Each completed load is recorded under the input files'
    fingerprint, so a rerun on the same files resumes with the incomplete loads.
    """
    run = _RefreshRun(raw_dir, staging, warehouse, strict)
    run.once(run.start)
    dimensions = [
        partial(run.once, load) for load in (run.geography, run.customers, run.variants)
    ]
    run_concurrently(staging.spark, *dimensions, run.stage_facts)
    run_concurrently(
        staging.spark, partial(run.once, run.purchases), partial(run.once, run.sales)
    )
    loads = (
        run.geography,
        run.customers,
        run.products,
        run.variants,
        run.purchases,
        run.sales,
    )
    return {load.__name__: warehouse.notes[run.record_of(load)] for load in loads}


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a trial warehouse and return each loaded table's row count before and after."""
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse(with_orders=False)

    def get_row_counts(alias: str) -> DataFrame:
        table_stats = describe_tables(warehouse, REFRESHED_TABLES)
        return table_stats.selectExpr("table_name", f"row_count AS {alias}")

    counts_before = get_row_counts("rows_before")
    refresh(data_dir, tables.trial_staging(), warehouse)
    return counts_before.join(get_row_counts("rows_after"), "table_name")
