"""Dimension upsert logic shared by the customer, product and variant loads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup
from trastienda.operators.merge import UpsertResult, upsert
from trastienda.plans.loading.guard import (
    LoadResult,
    validate_added_foreign_keys,
    raise_on_violations,
)
from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import COUNT, Table
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize_with_metrics
from trastienda.sources.staging import Staging
from trastienda.sources.warehouse import Warehouse

# Reason code for rows that are skipped rather than invalid, so they never fail a strict load.
NO_PARENT = "no_parent"


@dataclass(frozen=True)
class Dimension:
    """Upsert configuration and logic for a dimension table.

    The methods take validated rows with all table columns except `id`, plus the `order` column
    and a `reason` that is null for accepted rows.

    Attributes:
        key: The business key.
        order: The column used to order rows that share a key.
        mutable: The columns that a later row overwrites.
    """

    job: str
    table: Table
    key: str
    order: str
    mutable: tuple[str, ...]

    def merge(
        self, validated: DataFrame, existing: DataFrame, warehouse: Warehouse
    ) -> UpsertResult:
        """Upsert into `existing`, which must include all warehouse rows with the batch's keys."""
        accepted = validated.filter("reason IS NULL")
        last_id = warehouse.last_id(self.table)
        return upsert(existing, accepted, self.key, self.order, self.mutable, last_id)

    def summarize(self, existing: DataFrame, validated: DataFrame) -> DataFrame:
        """Return one row of counts. Accepted rows are updates, except the first for a new key."""
        reason = F.col("reason")
        is_existing = F.isnotnull("id")
        combined = union_all(
            [validated.select(self.key, "reason"), existing.select(self.key, "id")]
        )
        per_key = combined.groupBy(self.key).agg(
            F.count("id").alias("stored"),
            F.count_if(~is_existing & reason.isNull()).alias("accepted"),
            F.count_if(reason == NO_PARENT).alias("no_parent"),
            F.count_if(reason != NO_PARENT).alias("failed"),
        )
        totals = per_key.agg(
            F.count_if(F.expr("accepted > 0 AND stored = 0")).alias("inserted"),
            *(total(name, as_type=COUNT).alias(name) for name in per_key.columns[1:]),
        )
        return totals.selectExpr(
            "no_parent + failed + accepted AS offered",
            "no_parent",
            "failed",
            "inserted",
            "accepted - inserted AS updated",
            "stored + inserted AS table_total",
        )

    def load(
        self,
        validated: DataFrame,
        staging: Staging,
        warehouse: Warehouse,
        strict: bool,
        build_notes: Callable[[Report], Mapping[str, Any]] = lambda metrics: {},
    ) -> LoadResult:
        """Commit the merged table atomically and quarantine rows with a non-null `reason`.

        Only buckets that contain an accepted key are read and rewritten.
        `build_notes` maps the load metrics to metadata that is saved in the same commit.
        """
        reason = F.col("reason")
        validated, counts = materialize_with_metrics(
            validate_added_foreign_keys(validated, self.table, warehouse, "reason"),
            offered=F.count("*"),
            no_parent=F.count_if(reason == NO_PARENT),
            failed=F.count_if(reason != NO_PARENT),
        )
        if strict and counts["failed"]:
            raise_on_violations(self.job, validated.filter(reason != NO_PARENT))

        def write_merged() -> tuple[UpsertResult, int]:
            buckets = warehouse.buckets_of(
                self.table, validated.filter(reason.isNull())
            )
            merged = self.merge(
                validated, warehouse.read(self.table, buckets), warehouse
            )
            written = transaction.replace(self.table, merged.table, buckets)
            if buckets is None:
                return merged, written.count
            return merged, warehouse.read(self.table).count() + merged.inserted

        with warehouse.transaction() as transaction:
            (merged, row_count), _ = run_concurrently(
                warehouse.spark,
                write_merged,
                lambda: staging.quarantine(self.job, validated),
            )
            updated = (
                counts["offered"]
                - counts["no_parent"]
                - counts["failed"]
                - merged.inserted
            )
            counts.update(
                inserted=merged.inserted, updated=updated, table_total=row_count
            )
            for key, value in build_notes(counts).items():
                transaction.note(key, value)
        outcomes = self._with_outcomes(warehouse.read(self.table), merged.changes)
        return LoadResult(report(self.job, **counts), outcomes)

    def _with_outcomes(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        is_new = F.isnotnull("accepted_rows") & F.isnull("stored_id")
        is_updated = F.col("stored_id") == F.col("id")
        outcome = (
            F.when(is_new, "inserted")
            .when(is_updated, "updated")
            .otherwise("untouched")
        )
        return lookup(df, changes, self.key).withColumns(
            {"outcome": outcome, "stored_id": F.when(~is_new, F.col("id"))}
        )
