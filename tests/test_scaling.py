"""Test that query plans stay parallel under key skew and avoid unnecessary reads."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators import lookups
from trastienda.operators.ordered import accumulate, row_number
from trastienda.operators.ranges import build_range_filter
from trastienda.plans.models.recommendations import recommend
from trastienda.plans.quality import checks
from trastienda.plans.staging import purchases, sales
from trastienda.plans.views import get_sales_for_month
from trastienda.queries import QUERIES
from trastienda.sizing import bounded_tasks
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

NUM_ROWS = 40_000

# Queries that build a single lazy plan, so explain() shows all of their work.
SINGLE_PLAN_QUERIES = [
    "active_promotions",
    "apply_promotions",
    "build_sku_codes",
    "campaign_results",
    "cohort_retention",
    "customer_change_history",
    "eligible_staff",
    "enrich_line_prices",
    "moving_average_cost",
    "reorder_proposals",
    "sales_margin_cube",
    "stock_running_balance",
    "stockout_periods",
    "top_products_per_branch",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark, configure) -> DataFrame:
    """Return a DataFrame where half the rows share a key, with AQE thresholds lowered to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == NUM_ROWS
    return partition_ids.value_counts(normalize=True).max()


def get_broadcast_join_keys(plan: str) -> set[str]:
    """Return the join keys of each broadcast hash join in a formatted plan."""
    join_keys = re.findall(r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(.*)\]", plan)
    return {re.sub(r"#\d+L?", "", key) for key in join_keys}


def test_lookup_splits_skewed_key_when_joining_own_aggregate(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert largest_partition_fraction(hot_rows.join(counts_df, "key", "left")) > 0.5
    assert largest_partition_fraction(lookups.lookup(hot_rows, counts_df, "key")) < 0.2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_split_skewed_group(hot_rows, thin_slices, keys):
    assert (
        largest_partition_fraction(accumulate(hot_rows, keys, ["id"], n=row_number()))
        < 0.2
    )


def test_broadcasts_only_tables_within_row_limit(hot_rows, plan_of, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 10)
    for num_rows, is_broadcast in [(10, True), (11, False)]:
        lookup_df = lookups.broadcast_if_small(hot_rows.sparkSession.range(num_rows))
        assert (
            "Broadcast" in plan_of(lookups.lookup(hot_rows, lookup_df, "id"))
        ) == is_broadcast


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plans_use_only_equi_joins_and_no_python_udfs(
    spark, small_dir, thin_slices, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "name", ["top_products_per_branch", "sample_variants_per_product"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, small_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["reconcile_ledger_sales"](spark, small_dir))
    assert "EqualTo(tipo_movimiento_id,1)" in plan
    assert "ReadSchema: struct<venta_id:bigint,variante_id:bigint,cantidad:int>" in plan


def test_month_filter_is_pushed_down_to_header_and_line_scans(
    spark, small_dir, plan_of
):
    headers_df, lines_df = get_sales_for_month(
        Tables(spark, small_dir), date(2024, 3, 1)
    )
    assert "GreaterThanOrEqual(fecha_hora,2024-03-01" in plan_of(headers_df)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(venta_id", plan_of(lines_df)
    )


def test_outlier_id_does_not_widen_range_filter(spark):
    ids_df = spark.range(90_000, 90_100).union(spark.range(5, 6))
    assert (
        spark.range(100_000).where(build_range_filter(ids_df, "id")("id")).count()
        == 101
    )


@pytest.mark.parametrize("job", [sales, purchases])
def test_staging_scans_export_once(shop, staging, monkeypatch, job):
    scan_counters, read_raw = [], job.read_raw

    def read_raw_with_counter(spark, path, table):
        source = read_raw(spark, path, table)
        counter = spark.sparkContext.accumulator(0)
        scan_counters.append(counter)
        count_udf = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return replace(source, rows=source.rows.where(count_udf()))

    monkeypatch.setattr(job, "read_raw", read_raw_with_counter)
    if job is sales:
        sales.stage_sales(f"{shop()}/ventas_raw.parquet", staging)
    else:
        purchases.stage_purchases(f"{shop()}/compras_raw.parquet", staging)
    assert [counter.value for counter in scan_counters] == [1]


def test_fuzzy_sku_matching_broadcasts_only_lengths(spark, shop, plan_of):
    data_dir = shop(ventas_raw=[{"sku_variante": "REM-AZU-X"}])
    assert get_broadcast_join_keys(
        plan_of(QUERIES["suggest_sku_fixes"](spark, data_dir))
    ) == {"_length"}


def test_bounded_tasks_scales_with_input_until_outermost_context_exits(
    spark, configure, plan_of
):
    split_key = "files.maxPartitionBytes"
    advisory_key = "adaptive.advisoryPartitionSizeInBytes"
    configure({f"spark.sql.{advisory_key}": "8k"})
    original_conf = spark.conf.getAll
    df = spark.range(100, numPartitions=20)
    with pytest.raises(OSError), bounded_tasks(df, megabytes=1):
        with bounded_tasks(spark.range(1)):
            pass
        assert ", 40), ENSURE" in plan_of(df.groupBy(F.col("id") % 7).count())
        assert [
            spark.conf.get(f"spark.sql.{key}") for key in (split_key, advisory_key)
        ] == ["1048576", "8192"]
        raise OSError("disk full")
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name", ["audit_warehouse", "check_foreign_keys", "check_unique_keys"]
)
def test_key_check_partitions_scale_with_input_splits(
    spark, shop, configure, monkeypatch, name
):
    configure({"spark.sql.files.maxPartitionBytes": "256"})
    conf_keys = (
        "coalescePartitions.initialPartitionNum",
        "advisoryPartitionSizeInBytes",
    )

    def get_active_settings(_findings: DataFrame) -> list[int]:
        return [int(spark.conf.get(f"spark.sql.adaptive.{key}")) for key in conf_keys]

    monkeypatch.setattr(checks, "materialize", get_active_settings)
    num_partitions, partition_bytes = QUERIES[name](spark, shop())
    assert num_partitions > 10 and partition_bytes == 16 << 20


def test_recommend_broadcasts_only_top_ranked_products(spark, plan_of):
    purchases_df = spark.range(20).selectExpr(
        "id % 4 customer_id", "id % 7 product_id", "1L lines"
    )
    assert get_broadcast_join_keys(
        plan_of(recommend(materialize(purchases_df), 3))
    ) == {"rank"}
