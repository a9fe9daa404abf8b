"""Resolve a query's input tables from a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.schemas.model import Table
from trastienda.schemas.raw import RAW_INPUTS
from trastienda.schemas.stored import PURCHASE_TABLES, STORED_TABLES
from trastienda.session import configure_skew_join
from trastienda.sources.cells import RawInput
from trastienda.sources.filing import Partitions
from trastienda.sources.raw_inputs import find_raw_path, read_raw, read_raw_strict
from trastienda.sources.scratch import make_scratch_path
from trastienda.sources.staging import Staging
from trastienda.sources.warehouse import Warehouse, read_stored


class Tables:
    """Reads tables from a warehouse or snapshot folder, locating any raw inputs in it by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_skew_join(spark)
        self.folder = folder

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a table, pruning to the given month or bucket partitions where possible.

        Raw inputs fail on any malformed row to avoid partial results.
        """
        if table not in RAW_INPUTS:
            return read_stored(self.spark, self.folder, table, partitions)
        return read_raw_strict(self.spark, self.raw_path(table), table)

    def inspect(self, table: Table) -> RawInput:
        """Return a table's parsed and malformed rows, for checks that report on both."""
        if table not in RAW_INPUTS:
            return RawInput(self.read(table))
        return read_raw(self.spark, self.raw_path(table), table)

    def raw_path(self, table: Table) -> str:
        return find_raw_path(self.spark, self.folder, table)

    def trial_staging(self) -> Staging:
        """Create a temporary staging area in scratch space."""
        return Staging(self.spark, make_scratch_path(self.spark, "staging"))

    def trial_warehouse(self, with_orders: bool = True) -> Warehouse:
        """Create a scratch warehouse that inherits these tables without modifying them."""
        tables = [
            table
            for table in STORED_TABLES.values()
            if with_orders or table not in PURCHASE_TABLES
        ]
        warehouse = Warehouse(self.spark, make_scratch_path(self.spark, "warehouse"))
        return warehouse.inherit(self.folder, tables)
