"""Cascading deletes of document headers and their lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.errors import InputError
from trastienda.functions.aggregates import total
from trastienda.functions.rules import first_matching_label
from trastienda.functions.times import month_label
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import join_parent
from trastienda.operators.ranges import build_range_filter
from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import COUNT, Table
from trastienda.schemas.stored import PURCHASE_LINES, SALE_LINES, STORED_TABLES
from trastienda.session import run_concurrently
from trastienda.sources.filing import get_line_partitions
from trastienda.sources.scratch import materialize_with_metrics
from trastienda.sources.warehouse import Transaction, Warehouse

DOCUMENT_LINES = {"sale": SALE_LINES, "purchase": PURCHASE_LINES}


def cascade_delete(
    line_table: Table, ids: DataFrame, warehouse: Warehouse, transaction: Transaction
) -> Report:
    """Delete headers by warehouse `id`, and their lines, rewriting only affected month partitions.

    Other partitions of the line table are not scanned. An id with no matching header is ignored,
    even if lines reference it.
    """
    header_fk = line_table.header_link
    in_id_range = build_range_filter(ids, "id")
    header_table = STORED_TABLES[header_fk.parent]
    candidates_df = (
        warehouse.read(header_table)
        .filter(in_id_range("id"))
        .select("id", header_table.dated_by)
    )
    headers_to_delete, metrics = materialize_with_metrics(
        candidates_df.join(ids.distinct(), "id", "left_semi"),
        months=F.array_join(F.collect_set(month_label(header_table.dated_by)), " "),
    )

    def delete_from(table: Table, join_key: str) -> int:
        return transaction.rewrite(
            table,
            lambda df: join_parent(
                df.filter(in_id_range(join_key)),
                headers_to_delete,
                join_key,
                "left_semi",
            ),
            lambda df: join_parent(df, headers_to_delete, join_key, "left_anti"),
            get_line_partitions(metrics["months"].split()),
        )

    header_count, line_count = run_concurrently(
        warehouse.spark,
        partial(delete_from, header_table, "id"),
        partial(delete_from, line_table, header_fk.name),
    )
    return {"deleted_headers": header_count, "deleted_lines": line_count}


def delete_documents(documents: DataFrame, warehouse: Warehouse) -> Report:
    """Delete the documents identified by `kind` and `document_id` in a single commit.

    The stock ledger is not modified. Duplicate ids count once, and reruns are idempotent.
    """
    count_exprs = {kind: F.count_if(F.col("kind") == kind) for kind in DOCUMENT_LINES}
    documents, counts = materialize_with_metrics(
        documents, all=F.count("*"), **count_exprs
    )
    if counts.pop("all") > sum(counts.values()):
        raise InputError(
            f"a document's kind must be one of {', '.join(DOCUMENT_LINES)}"
        )

    def delete_by_kind(kind: str) -> Report:
        ids = documents.filter(F.col("kind") == kind).select(
            F.col("document_id").alias("id")
        )
        return cascade_delete(DOCUMENT_LINES[kind], ids, warehouse, transaction)

    kinds = [kind for kind in DOCUMENT_LINES if counts[kind]]
    with warehouse.transaction() as transaction:
        metrics = run_concurrently(
            warehouse.spark, *(partial(delete_by_kind, kind) for kind in kinds)
        )
    return report("delete_documents", **dict(zip(kinds, metrics)))


def audit_document_deletions(
    kind: str, before: Warehouse, after: Warehouse
) -> DataFrame:
    """Compare two warehouse states, returning the outcome and line counts per document of `kind`."""
    line_table = DOCUMENT_LINES[kind]
    fk_column = line_table.header_link.name
    header_table = STORED_TABLES[line_table.header_link.parent]
    combined_df = union_all(
        [
            before.read(header_table).selectExpr(
                "id AS document_id", "true AS was_stored"
            ),
            after.read(header_table).selectExpr(
                "id AS document_id", "true AS is_stored"
            ),
            before.read(line_table).selectExpr(
                f"{fk_column} AS document_id", "true AS old_line"
            ),
            after.read(line_table).selectExpr(
                f"{fk_column} AS document_id", "true AS line", "cantidad"
            ),
        ]
    )
    outcome_conditions = {
        "kept": F.bool_or("is_stored"),
        "deleted": F.bool_or("was_stored"),
    }
    documents = combined_df.groupBy("document_id").agg(
        first_matching_label({**outcome_conditions, "no_header": F.lit(True)}).alias(
            "outcome"
        ),
        (F.count("old_line") - F.count("line")).alias("lines_deleted"),
        F.count("line").alias("lines_left"),
        total("cantidad", as_type=COUNT).alias("units_left"),
    )
    return documents.select(F.lit(kind).alias("kind"), "*")
