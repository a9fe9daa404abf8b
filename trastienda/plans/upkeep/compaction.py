"""Compact the small files produced by repeated loads."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial

from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import Table
from trastienda.schemas.stored import FACT_TABLES
from trastienda.session import run_concurrently
from trastienda.sources.filing import folder_of, part_of
from trastienda.sources.warehouse import COMPACTED, Warehouse

SMALL_FILE_BYTES = 8 << 20
# A dimension's bucket count doubles until the average bucket size is at most this multiple of the
# small-file threshold.
_SMALL_FILES_PER_BUCKET = 16


def compact(
    warehouse: Warehouse, table: Table, small_bytes: int = SMALL_FILE_BYTES
) -> Report:
    """Compact the small files in each month partition or bucket into fewer files sorted by key.

    Large files are left in place, so the cost scales with the data loaded since the last run, and
    a rerun rewrites nothing. The full table is rewritten only to merge streaming patches or partial
    rows, or when a dimension needs more buckets. Added columns and foreign keys are preserved.
    Returns the number of `files` and `rows` rewritten.
    """
    contents = warehouse.contents(table)
    file_sizes = warehouse.file_sizes(table)
    num_buckets = contents.buckets
    while (
        num_buckets
        and sum(file_sizes.values())
        > num_buckets * _SMALL_FILES_PER_BUCKET * small_bytes
    ):
        num_buckets *= 2
    has_partial_rows = (
        table.merge and file_sizes and not _is_single_compaction_output(file_sizes)
    )

    with warehouse.transaction() as transaction:
        if contents.patches or has_partial_rows or num_buckets > contents.buckets:
            input_files, row_count = (
                file_sizes,
                transaction.merge_whole(table, num_buckets).count,
            )
        elif input_files := select_files_to_compact(file_sizes, small_bytes):
            row_count = transaction.merge_files(
                table, input_files, file_sizes.keys() - input_files
            ).count
        else:
            row_count = 0
    return report("compact", files=len(input_files), rows=row_count)


def compact_facts(warehouse: Warehouse) -> Report:
    """Compact every fact table in the warehouse, using one commit per table."""
    tables = [table for table in FACT_TABLES if warehouse.has(table)]
    results = run_concurrently(
        warehouse.spark, *(partial(compact, warehouse, table) for table in tables)
    )
    return {table.name: metrics for table, metrics in zip(tables, results)}


def select_files_to_compact(
    file_sizes: Mapping[str, int], small_bytes: int
) -> set[str]:
    """Return the small files of each partition with several, unless one compaction wrote them all."""
    paths_by_partition = defaultdict(list)
    for path, size in file_sizes.items():
        if size < small_bytes:
            paths_by_partition[part_of(path)].append(path)
    eligible_groups = [
        paths
        for paths in paths_by_partition.values()
        if len(paths) > 1 and not _is_single_compaction_output(paths)
    ]
    return set().union(*eligible_groups)


def _is_single_compaction_output(paths: Collection[str]) -> bool:
    folder, *other_folders = set(map(folder_of, paths))
    return not other_folders and COMPACTED in folder
