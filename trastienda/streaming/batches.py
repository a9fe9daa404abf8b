"""Write micro-batches with tiered compaction to limit the number of small folders."""

from datetime import datetime

from pyspark.sql import DataFrame

from trastienda.schemas.model import Table
from trastienda.sources.warehouse import Transaction, Warehouse, WriteResult

FOLDERS_PER_MERGE_SETTING = "spark.trastienda.foldersPerMerge"


class BatchTransaction(Transaction):
    """A transaction that compacts the folders of earlier micro-batches as it writes its own.

    Each batch writes a tier 0 folder, and by default 16 folders of one tier are compacted into one
    of the next. A million batches therefore leave fewer than 100 folders and rewrite each row at
    most four times. Folders from loads or regular compaction have no tier and are never rewritten
    here.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, datetime.now())
        self._per_merge = int(warehouse.spark.conf.get(FOLDERS_PER_MERGE_SETTING, "16"))
        if self._per_merge < 2:
            raise ValueError(f"{FOLDERS_PER_MERGE_SETTING} must be at least 2")

    def _write(
        self, table: Table, rows: DataFrame, manifest_paths: list[str], suffix: str = ""
    ) -> WriteResult:
        tier, tail = 0, slice(-self._per_merge, None)
        while (
            sum(folder.endswith(f"_tier{tier}") for folder in manifest_paths[tail])
            == self._per_merge
        ):
            merged_df = self._warehouse.scan(table, manifest_paths[tail])
            del manifest_paths[tail]
            tier += 1
            super()._write(table, merged_df, manifest_paths, f"{suffix}_tier{tier}")
        return super()._write(table, rows, manifest_paths, f"{suffix}_tier0")
