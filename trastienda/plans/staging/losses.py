"""Data quality reports that account for rows rejected and values overridden during staging."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup, find_unmatched_keys
from trastienda.plans.staging.products import group_products
from trastienda.plans.staging.purchases import screen_purchases
from trastienda.plans.staging.sales import HEADER_FIELDS, screen_sales, valid_sale_lines
from trastienda.plans.staging.variants import screen_variants
from trastienda.schemas.model import Table
from trastienda.schemas.raw import PRODUCT_MASTER, PURCHASE_EXPORT, POS_EXPORT
from trastienda.schemas.stored import CATEGORIES, COLORS, SIZES
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the rows rejected by the sales, purchase and variant transforms.

    Returns each row's source table, `seq` and rejection reason. The raw values are written under
    `output_dir` so that they can be corrected and resubmitted.
    """
    tables = Tables(spark, data_dir)
    staging = Staging(spark, output_dir) if output_dir else tables.trial_staging()
    colors = tables.read(COLORS)
    sizes = tables.read(SIZES)
    validators = {
        POS_EXPORT: screen_sales,
        PURCHASE_EXPORT: screen_purchases,
        PRODUCT_MASTER: lambda master: screen_variants(master, colors, sizes),
    }

    def quarantine_rejects(table: Table) -> None:
        source = tables.inspect(table)
        validated = validators[table](source.rows).select(*table.columns, "reason")
        staging.quarantine(table.name, validated, source.unreadable)

    write_tasks = [partial(quarantine_rejects, table) for table in validators]
    run_concurrently(spark, *write_tasks)
    return union_all(
        staging.rejected(table.name).selectExpr("job AS table_name", "seq", "reason")
        for table in validators
    )


def count_outcomes(validated: DataFrame, document_key: str) -> DataFrame:
    """Return one row of counts: input, rejected and valid lines, and documents with valid lines."""
    reason = F.col("reason")
    return validated.agg(
        F.count("*").alias("rows_in"),
        F.count_if(reason == "missing_data").alias("missing_data"),
        F.count_if(reason != "missing_data").alias("rule_failures"),
        F.count_if(reason.isNull()).alias("lines_out"),
        F.count_distinct(F.when(reason.isNull(), F.col(document_key))).alias(
            "headers_out"
        ),
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile POS and purchase line counts by outcome: missing data, rule failure or valid.

    Returns one row per source. The three outcomes sum to `rows_in`, so a spike in one suggests a
    broken export. Unparseable rows count as rule failures.
    """
    tables = Tables(spark, data_dir)

    def summarize_table(
        table: Table, validate: Callable[[DataFrame], DataFrame], document_key: str
    ) -> DataFrame:
        source = tables.inspect(table)
        counts = count_outcomes(
            source.with_unreadable(validate(source.rows), "reason"), document_key
        )
        return counts.select(F.lit(table.name).alias("table_name"), "*")

    sales_counts = summarize_table(POS_EXPORT, screen_sales, "ticket_nro")
    return sales_counts.unionByName(
        summarize_table(PURCHASE_EXPORT, screen_purchases, "orden_compra_id")
    )


def unmatched_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product master values missing from the category, colour and size lookup tables.

    Each value must be added to its lookup table or corrected in the master. `affected` counts the
    rejected products for a category, and the rejected variants otherwise. A variant is counted
    under the first lookup it fails.
    """
    tables = Tables(spark, data_dir)
    master = tables.read(PRODUCT_MASTER)
    priced_products = group_products(master).filter("list_price >= 0")
    unmatched_categories = find_unmatched_keys(
        priced_products, tables.read(CATEGORIES), {"category": "nombre"}
    ).selectExpr("'category' AS lookup", "category AS name", "affected")
    unmatched_colors_and_sizes = (
        screen_variants(master, tables.read(COLORS), tables.read(SIZES))
        .filter("reason IN ('color', 'size')")
        .selectExpr("reason AS lookup", "IF(reason = 'color', color, talle) AS name")
        .groupBy("lookup", "name")
        .agg(F.count("*").alias("affected"))
    )
    return unmatched_categories.unionByName(unmatched_colors_and_sizes)


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Return one row per ticket and header field with conflicting values across its valid lines."""
    header_versions = materialize(
        lines.groupBy("ticket_nro", *HEADER_FIELDS).agg(
            F.min("seq").alias("first_seq"), F.count("*").alias("line_count")
        )
    )
    # Nearly all tickets have a single header version. Filter them out before the unpivot expands
    # each row into seven.
    multi_version_tickets = (
        header_versions.groupBy("ticket_nro").count().filter("count > 1")
    )
    string_cols = [
        F.col(name).cast("string").alias(raw_name)
        for name, raw_name in HEADER_FIELDS.items()
    ]
    value_counts = (
        lookup(header_versions, multi_version_tickets, "ticket_nro", "left_semi")
        .unpivot(
            ["ticket_nro", "first_seq", "line_count"],
            string_cols,
            "column_name",
            "value",
        )
        .filter("value IS NOT NULL")
        .groupBy("ticket_nro", "column_name", "value")
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.sum("line_count").alias("line_count"),
        )
    )
    overridden_count = F.sum("line_count") - F.min_by("line_count", "first_seq")
    return (
        value_counts.groupBy("ticket_nro", "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("first_seq").alias("kept_seq"),
            overridden_count.alias("overruled_lines"),
        )
        .filter("distinct_values > 1")
    )


def ticket_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickets whose lines have conflicting timestamps, customers, branches or sellers.

    Staging silently keeps the first value, so use this report to detect POS terminals that reuse
    ticket numbers. Returns one row per ticket and field; nulls do not count as conflicts.
    """
    pos_export = Tables(spark, data_dir).read(POS_EXPORT)
    return find_header_conflicts(valid_sale_lines(screen_sales(pos_export)))
