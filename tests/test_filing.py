"""Tests for file pruning and compaction: jobs read and rewrite only the files they need."""

import re
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import collect_sorted_rows
from trastienda.operators.ranges import build_range_filter
from trastienda.plans.loading.create import create_tables
from trastienda.plans.loading.customers import upsert_customers
from trastienda.plans.reports.sales import sales_margin_cube
from trastienda.plans.staging.customers import stage_customers
from trastienda.plans.stock.transfers import sessionize
from trastienda.plans.upkeep.compaction import compact
from trastienda.plans.upkeep.deletion import delete_documents
from trastienda.plans.views import get_sales_for_month
from trastienda.schemas.stored import CUSTOMERS, SALE_HEADERS, SALE_LINES
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse
from trastienda.streaming.customers import read_matching_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def append_tickets(warehouse: Warehouse, ids: range, month: int = 3) -> set[str]:
    """Append sale headers and return the URIs of the new data files."""
    headers_df = warehouse.spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id", "id AS ticket_nro", f"TIMESTAMP_NTZ '2024-0{month}-01' AS fecha_hora"
    )
    with warehouse.transaction() as transaction:
        return set(transaction.append(SALE_HEADERS, headers_df).rows.inputFiles())


def list_data_files(warehouse: Warehouse, table) -> set[str]:
    return set(Warehouse(warehouse.spark, warehouse.root).read(table).inputFiles())


def test_compaction_rewrites_only_small_files_and_is_idempotent(spark, warehouse):
    untouched_files = append_tickets(warehouse, range(100, 9100)) | append_tickets(
        warehouse, range(9), 4
    )
    for start in (10, 20, 30):
        append_tickets(warehouse, range(start, start + 5))
    assert compact(warehouse, SALE_HEADERS, small_bytes=20_000) == {
        "files": 3,
        "rows": 15,
    }
    files_after = list_data_files(warehouse, SALE_HEADERS)
    assert (
        len(untouched_files) == 2
        and len(files_after - untouched_files) == 1
        and untouched_files < files_after
    )
    assert compact(warehouse, SALE_HEADERS, small_bytes=20_000) == {
        "files": 0,
        "rows": 0,
    }
    assert list_data_files(warehouse, SALE_HEADERS) == files_after
    assert warehouse.read(SALE_HEADERS).count() == 9024


def test_compaction_preserves_large_file_in_same_directory(spark, warehouse, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "9000"})
    initial_files = append_tickets(warehouse, range(9003))
    append_tickets(warehouse, range(9003, 9005))
    assert compact(warehouse, SALE_HEADERS, small_bytes=20_000) == {
        "files": 2,
        "rows": 5,
    }
    assert len(initial_files & list_data_files(warehouse, SALE_HEADERS)) == 1
    delete_documents(spark.sql("SELECT 'sale' AS kind, 7L AS document_id"), warehouse)
    assert collect_sorted_rows(warehouse.read(SALE_HEADERS), "id") == [
        (n,) for n in range(9005) if n != 7
    ]


def test_single_customer_upsert_rewrites_one_bucket_after_rebucketing(
    shop, staging, warehouse
):
    # The email address is synthetic.
    raw_customers = [{"dni": "7", "email": "new@a.test"}]
    data_dir = shop(
        clientes=[{"dni": str(dni)} for dni in range(1, 101)],
        clientes_raw=raw_customers,
    )
    create_tables(warehouse, data_dir, [CUSTOMERS])
    assert (
        compact(warehouse.inherit(data_dir), CUSTOMERS, small_bytes=128)["rows"] == 100
    )
    files_before = list_data_files(warehouse, CUSTOMERS)
    assert len(files_before) == warehouse.contents(CUSTOMERS).buckets == 16

    stage_customers(f"{data_dir}/clientes_raw.parquet", staging)
    metrics = upsert_customers(staging, warehouse).report
    assert (metrics["inserted"], metrics["updated"], metrics["table_total"]) == (
        0,
        1,
        100,
    )
    files_after = list_data_files(warehouse, CUSTOMERS)
    assert len(files_before - files_after) == len(files_after - files_before) == 1
    expected = [(dni, "new@a.test" if dni == 7 else None) for dni in range(1, 101)]
    assert collect_sorted_rows(warehouse.read(CUSTOMERS), "id", "email") == expected


def test_single_month_jobs_prune_other_partitions(spark, shop, warehouse):
    data_dir = shop(
        ventas_cabecera=[{}, {"fecha_hora": "2024-04-01"}, {}],
        ventas_detalle=[{"venta_id": sale_id} for sale_id in (1, 2, 3)],
    )
    create_tables(warehouse, data_dir, [SALE_HEADERS, SALE_LINES])
    for df in get_sales_for_month(Tables(spark, warehouse.root), date(2024, 3, 1)):
        assert [re.search("month=[^/]+", uri)[0] for uri in df.inputFiles()] == [
            "month=2024-03"
        ]

    # Corrupt April's sale lines file so that any job that reads it fails.
    [april_uri] = warehouse.read(SALE_LINES, ["2024-04"]).inputFiles()
    Path(april_uri.removeprefix("file://")).write_text("no Parquet")
    total_df = sales_margin_cube(spark, warehouse.root, "2024-03").filter(
        "rolled_up = 15"
    )
    assert collect_sorted_rows(total_df, "units", "revenue") == [(2, 20)]
    metrics = delete_documents(
        spark.sql("SELECT 'sale' AS kind, 3L AS document_id"), warehouse
    )
    assert metrics == {"sale": {"deleted_headers": 1, "deleted_lines": 1}}


def test_late_ticket_lookup_pushes_down_equality_for_bloom_filter(
    spark, warehouse, capsys
):
    [uri] = append_tickets(warehouse, range(0, 4000, 2))
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'ticket_nro', ?::BIGINT)"
    for ticket_number, is_excluded in [(1001, True), (1002, False)]:
        result = duckdb.execute(
            probe_sql, [uri.removeprefix("file://"), ticket_number]
        ).fetchall()
        assert result == [(is_excluded,)]

    range_filter = build_range_filter(
        spark.range(5000, 5100).union(spark.range(1001, 1002)), "id"
    )
    warehouse.read(SALE_HEADERS).filter(range_filter("ticket_nro")).explain("formatted")
    pushed_filter = (
        "Or(EqualTo(ticket_nro,1001),And(GreaterThanOrEqual(ticket_nro,5000)"
    )
    assert pushed_filter in capsys.readouterr().out


def test_small_batch_filters_customers_before_merging_patches(
    spark, shop, warehouse, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    customers_df = warehouse.inherit(shop(clientes=[{}, {"dni": "2"}])).read(CUSTOMERS)
    with warehouse.transaction() as transaction:
        transaction.patch(
            CUSTOMERS, customers_df.withColumn("nombre", F.lit("Patched"))
        )
    batch_df = spark.range(2, 3).selectExpr("string(id) AS dni")
    matched_df = read_matching_rows(CUSTOMERS, "dni", batch_df, warehouse)
    assert collect_sorted_rows(matched_df, "id", "nombre") == [(2, "Patched")]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    operators = " ".join(re.findall("Exchange hash|BroadcastHashJoin|FileScan", plan))
    assert (
        operators.count("FileScan")
        == operators.count("BroadcastHashJoin FileScan")
        == 3
    )


def test_sessionize_starts_new_session_when_gap_exceeds_threshold(spark):
    event_times = [-12, -2, 8, 19, 20, 29, 39, 50]
    events_df = spark.range(1).select(
        F.col("id").alias("variant_id"),
        F.col("id").alias("hundredths"),
        F.explode(F.lit(event_times)).alias("micros"),
    )
    expected = list(zip(event_times, [0, 0, 0, 1, 1, 1, 1, 2]))
    assert collect_sorted_rows(sessionize(events_df, 10), "micros", "spell") == expected
