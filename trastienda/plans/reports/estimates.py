"""Approximate aggregates using sketches: fixed-size summaries built per task and then merged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.text import is_filled, normalize_sku
from trastienda.functions.times import month_start
from trastienda.plans.views import get_dated_headers
from trastienda.schemas.raw import POS_EXPORT
from trastienda.schemas.stored import SALE_HEADERS
from trastienda.sources.outputs import write_table
from trastienda.sources.scratch import make_scratch_path
from trastienda.sources.tables import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%, in at most 8 kB.
_BUYER_SKETCH_BITS = 14
# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
# This many counters per potentially frequent SKU keeps the count error below one fifth of
# the threshold.
_COUNTERS_PER_FREQUENT_SKU = 20
_MERGE_GROUPS = 256


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per branch and month, with subtotals for each and a grand total.

    Writes one HyperLogLog sketch per branch and month to `output_dir` and merges them for the
    totals. They can be merged later for any other period without rescanning the sales.
    """
    headers = get_dated_headers(Tables(spark, data_dir))
    sketches = headers.groupBy(
        F.col("sucursal_id").alias("branch_id"),
        month_start("fecha_hora").alias("month_start"),
    ).agg(
        F.count("*").alias("tickets"),
        F.hll_sketch_agg("cliente_id", _BUYER_SKETCH_BITS).alias("buyer_sketch"),
    )
    stored_sketches = write_table(
        sketches, output_dir or make_scratch_path(spark, "buyers")
    )
    return stored_sketches.cube("branch_id", "month_start").agg(
        F.sum("tickets").alias("tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ticket totals by branch and payment method.

    `p50`, `p90` and `p99` are observed totals, not interpolated values.
    """
    quantiles = F.percentile_approx("total_venta", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        Tables(spark, data_dir)
        .read(SALE_HEADERS)
        .groupBy("sucursal_id", "metodo_pago_id")
        .agg(F.count("*").alias("tickets"), quantiles.alias("quantiles"))
        .selectExpr(
            "sucursal_id AS branch_id",
            "metodo_pago_id AS payment_method_id",
            "tickets",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_frequent_skus(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find every SKU on at least `share` of the raw POS lines, and none below `share / 2`."""
    num_counters = math.ceil(_COUNTERS_PER_FREQUENT_SKU / share)
    sketch = F.expr(f"approx_top_k_accumulate(sku, {num_counters}) AS sketch")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch")
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
    # Merge in two stages so that no single task receives every partial sketch. The second stage
    # groups by a constant key, because merging zero sketches on empty input raises an error.
    return (
        Tables(spark, data_dir)
        .read(POS_EXPORT)
        .filter(is_filled("sku_variante"))
        .select(
            normalize_sku("sku_variante").alias("sku"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.pmod("task", F.lit(_MERGE_GROUPS)))
        .agg(sketch, F.count("*").alias("lines"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("lines").alias("total_lines"))
        .selectExpr(f"{top_k_expr} AS (sku, estimated_lines)", "total_lines")
        .filter(F.col("estimated_lines") >= 0.75 * share * F.col("total_lines"))
    )
