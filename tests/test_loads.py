"""Tests for load guarantees: idempotency, strict mode, ID assignment and failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support.comparing import collect_sorted_rows
from tests.support.shop import DNI
from trastienda.errors import ConstraintViolation, InputError
from trastienda.plans.loading import refresh as refreshing
from trastienda.plans.loading.create import create_tables
from trastienda.plans.loading.customers import upsert_customers
from trastienda.plans.loading.geography import add_geography
from trastienda.plans.loading.monthly import append_sales_by_month
from trastienda.plans.loading.products import upsert_products
from trastienda.plans.loading.variants import upsert_variants
from trastienda.plans.reports.mart import publish_sales_mart
from trastienda.plans.staging.customers import stage_customers
from trastienda.plans.staging.products import stage_products
from trastienda.plans.staging.purchases import stage_purchases
from trastienda.plans.staging.sales import stage_sales
from trastienda.plans.staging.variants import stage_variants
from trastienda.plans.upkeep.deletion import delete_documents
from trastienda.plans.upkeep.sales import delete_duplicate_sales
from trastienda.schemas import stored
from trastienda.sources.warehouse import Warehouse


def contents(warehouse: Warehouse, table, *columns: str) -> list[tuple]:
    """Return a table's sorted rows, read through a new Warehouse instance."""
    return collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.root).read(table), *columns
    )


def collect_report_details(staging, summary: dict) -> list[tuple]:
    """Return a report entry's detail values with the affected row count for each."""
    details = collect_sorted_rows(staging.spark.read.parquet(summary["path"]))
    assert len(details) == summary["count"]
    return details


def test_customer_upsert_enforces_unique_email_and_is_idempotent(
    shop, staging, warehouse_on
):
    # The email addresses are synthetic.
    data_dir = shop(
        clientes=[{"email": "luz@a.test"}],
        clientes_raw=[
            {"nombre": "First", "email": "one@a.test"},
            {"nombre": "Second", "email": "two@a.test"},
            {"dni": DNI, "nombre": "Renamed", "email": None},
            {"dni": "300", "email": "luz@a.test"},
        ],
    )
    warehouse = warehouse_on(data_dir)
    stage_customers(f"{data_dir}/clientes_raw.parquet", staging)
    with pytest.raises(ConstraintViolation, match="taken:email"):
        upsert_customers(staging, warehouse, strict=True)
    assert contents(warehouse, stored.CUSTOMERS, "email") == [("luz@a.test",)]

    metrics = upsert_customers(staging, warehouse).report
    assert (metrics["inserted"], metrics["updated"], metrics["failed"]) == (1, 2, 1)
    expected = [(1, "Luz", None), (2, "First", "two@a.test")]
    assert contents(warehouse, stored.CUSTOMERS, "id", "nombre", "email") == expected
    assert collect_sorted_rows(staging.rejected("load_customers"), "seq", "reason") == [
        (4, "taken:email")
    ]

    # The first run cleared Luz's email, but a rerun must not assign it to another customer.
    stage_customers(f"{data_dir}/clientes_raw.parquet", staging)
    assert upsert_customers(staging, warehouse).report["inserted"] == 0
    assert contents(warehouse, stored.CUSTOMERS, "id", "nombre", "email") == expected


def test_signup_date_defaults_to_load_time_only_if_column_is_missing(
    shop, staging, warehouse_on, tmp_path
):
    header = "nombre,apellido,dni,email,fecha_nacimiento,localidad_id,genero"
    input_dir = tmp_path / "sheets"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(f"{header}\nAna,Paz,1,,,1,F\n")
    (input_dir / "2.csv").write_text(f"{header},fecha_alta\nEva,Paz,2,,,1,F,\n")
    stage_customers(str(input_dir), staging)
    warehouse = warehouse_on(shop(clientes=[]))
    now = datetime(2026, 1, 2, 3)
    upsert_customers(staging, warehouse, now=now)
    assert contents(warehouse, stored.CUSTOMERS, "dni", "fecha_alta") == [
        ("1", now),
        ("2", None),
    ]


def test_retry_does_not_reapply_committed_customer_upsert(
    shop, staging, warehouse_on, monkeypatch
):
    # The email address is synthetic.
    email_row = {"email": "luz@a.test"}
    data_dir = shop(clientes=[email_row], clientes_raw=[{"dni": DNI}, email_row])
    warehouse = warehouse_on(data_dir)

    def upsert_then_fail(*args) -> None:
        upsert_customers(*args)
        raise OSError("power cut")

    monkeypatch.setattr(refreshing, "upsert_customers", upsert_then_fail)
    with pytest.raises(OSError):
        refreshing.refresh(data_dir, staging, warehouse)
    metrics = refreshing.refresh(
        data_dir, staging, Warehouse(warehouse.spark, warehouse.root)
    )
    assert metrics["customers"]["failed"] == 1
    assert contents(warehouse, stored.CUSTOMERS, "dni", "email") == [(DNI, None)]


def test_product_and_variant_upserts_are_idempotent(shop, staging, warehouse_on):
    new_product_row = {"producto": "Buzo", "sku": "b"}
    unknown_category_row = {"categoria": "Gorros", "sku": "g"}
    data_dir = shop(
        maestro_productos=[
            {"precio_lista": 12},
            new_product_row,
            unknown_category_row,
            {"sku": "x", "color": "Gris"},
        ]
    )
    warehouse = warehouse_on(data_dir)
    master_path = f"{data_dir}/maestro_productos.parquet"
    metrics = stage_products(master_path, staging, warehouse) | stage_variants(
        master_path, staging, warehouse
    )
    assert collect_report_details(staging, metrics["unknown_categories"]) == [
        ("Gorros", 1)
    ]
    assert collect_report_details(staging, metrics["unknown_colors"]) == [("Gris", 1)]
    for expected_inserts in (1, 0):
        assert (
            upsert_products(staging, warehouse, strict=True).report["inserted"]
            == expected_inserts
        )
        assert upsert_variants(staging, warehouse, strict=True).report["no_parent"] == 1
        assert contents(warehouse, stored.PRODUCTS, "id", "precio_lista") == [
            (1, 11),
            (2, 10),
        ]
        assert contents(warehouse, stored.VARIANTS, "id", "producto_id") == [
            (1, 1),
            (2, 2),
        ]


def test_provinces_stay_committed_when_locality_load_fails(
    shop, staging, warehouse_on, break_appends, monkeypatch
):
    body = '{"localidades": [{"nombre": "Baja"}]}'
    localities_response = {"recurso": "localidades", "provincia": "Sur", "cuerpo": body}
    data_dir = shop(
        geo_respuestas=[
            {},
            localities_response,
            {**localities_response, "provincia": "Luna"},
            {"cuerpo": "<html>"},
        ]
    )
    warehouse = warehouse_on(data_dir)
    responses_path = f"{data_dir}/geo_respuestas.parquet"
    break_appends(stored.LOCALITIES)
    with pytest.raises(OSError):
        add_geography(responses_path, staging, warehouse)
    monkeypatch.undo()
    assert contents(warehouse, stored.PROVINCES) == [(1, "Norte"), (2, "Sur")]

    for expected_inserts in (1, 0):
        metrics = add_geography(responses_path, staging, warehouse)
        assert metrics == {
            "provinces": 0,
            "localities": expected_inserts,
            "rejected": 2,
        }
        assert contents(warehouse, stored.LOCALITIES) == [
            (1, "Alta", 1),
            (2, "Baja", 2),
        ]


def test_interrupted_monthly_load_resumes(shop, staging, warehouse_on):
    tickets = [
        {"ticket_nro": 510 - n, "fecha_hora": f"2025-0{n}-05"} for n in (1, 2, 3)
    ]
    data_dir = shop(ventas_raw=tickets)
    warehouse = warehouse_on(data_dir)
    stage_sales(f"{data_dir}/ventas_raw.parquet", staging)

    def interrupt_in_february(progress: float) -> None:
        if progress > 0.5:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        append_sales_by_month(staging, warehouse, interrupt_in_february)
    headers = contents(warehouse, stored.SALE_HEADERS)
    lines = contents(warehouse, stored.SALE_LINES)
    assert len(headers) == len(lines) == 2

    metrics = append_sales_by_month(staging, warehouse)
    assert metrics == {
        "skipped_months": ["2025-01"],
        "loaded_months": ["2025-02", "2025-03"],
    }
    late_data_dir = shop(
        ventas_raw=[{"ticket_nro": 600, "fecha_hora": "2025-01-31"}, *tickets]
    )
    stage_sales(f"{late_data_dir}/ventas_raw.parquet", staging)
    append_sales_by_month(staging, warehouse)
    for table, initial_rows in [
        (stored.SALE_HEADERS, headers),
        (stored.SALE_LINES, lines),
    ]:
        final_rows = contents(warehouse, table)
        assert (
            final_rows[:2] == initial_rows
            and len({row[0] for row in final_rows}) == len(final_rows) == 5
        )


def test_delete_duplicate_sales_is_idempotent(shop, warehouse_on):
    warehouse = warehouse_on(
        shop(ventas_cabecera=[{}, {}], ventas_detalle=[{}, {"venta_id": 2}])
    )
    for expected_deletes in (1, 0):
        assert delete_duplicate_sales(warehouse) == {
            "deleted_headers": expected_deletes,
            "deleted_lines": expected_deletes,
        }
    assert (
        warehouse.last_id(stored.SALE_HEADERS)
        == warehouse.last_id(stored.SALE_LINES)
        == 2
    )


def test_delete_rewrites_only_affected_partitions(spark, shop, tmp_path):
    data_dir = shop(
        ventas_cabecera=[{}, {}, {"fecha_hora": "2024-04-01"}],
        ventas_detalle=[{"venta_id": sale_id} for sale_id in (1, 1, 2, 3, 9)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    fact_tables = (stored.SALE_HEADERS, stored.SALE_LINES)
    create_tables(warehouse, data_dir, fact_tables)

    def list_partition_files(month: str) -> set[str]:
        paths = (
            path for table in fact_tables for path in warehouse.read(table).inputFiles()
        )
        return {path for path in paths if f"month={month}" in path}

    march_files = list_partition_files("2024-03")
    other_files = list_partition_files("2024-04") | list_partition_files("undated")
    delete_keys_df = spark.sql(
        "SELECT 'sale' AS kind, explode(array(1L, 1L, 9L, NULL)) AS document_id"
    )
    for deleted_headers, deleted_lines in [(1, 2), (0, 0)]:
        metrics = delete_documents(delete_keys_df, warehouse)
        assert metrics == {
            "sale": {"deleted_headers": deleted_headers, "deleted_lines": deleted_lines}
        }
    assert contents(warehouse, stored.SALE_LINES, "venta_id") == [(2,), (3,), (9,)]
    assert (
        len(other_files) == 3
        and list_partition_files("2024-04") | list_partition_files("undated")
        == other_files
    )
    assert len(list_partition_files("2024-03") - march_files) == 2
    with pytest.raises(InputError):
        delete_documents(delete_keys_df.replace("sale", "ticket"), warehouse)


def test_create_tables_rerun_preserves_loaded_rows(spark, shop, staging, tmp_path):
    data_dir = shop()
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert len(create_tables(warehouse, data_dir)) == 20
    add_geography(f"{data_dir}/geo_respuestas.parquet", staging, warehouse)
    assert create_tables(warehouse, data_dir) == {}
    assert len(contents(warehouse, stored.PROVINCES)) == 2
    signs = dict(contents(warehouse, stored.MOVEMENT_TYPES, "id", "signo"))
    assert signs == {1: -1, 2: 1, 3: -1, 4: -1, 5: -1, 6: 1, 7: 1}


def test_failed_refresh_skips_downstream_steps_and_resumes(
    shop, staging, warehouse_on, monkeypatch
):
    data_dir = shop(
        maestro_productos=[{"producto": "Buzo", "sku": "new"}],
        ventas_raw=[{"dni_cliente": "200", "sku_variante": "new"}],
    )
    warehouse = warehouse_on(data_dir)

    def fail(*_) -> None:
        raise OSError("disk full")

    monkeypatch.setattr(refreshing, "upsert_variants", fail)
    with pytest.raises(OSError):
        refreshing.refresh(data_dir, staging, warehouse)
    assert len(contents(warehouse, stored.PRODUCTS)) == 2
    assert len(contents(warehouse, stored.SALE_HEADERS)) == 1

    monkeypatch.undo()
    monkeypatch.setattr(refreshing, "upsert_products", fail)
    refreshing.refresh(data_dir, staging, Warehouse(warehouse.spark, warehouse.root))
    assert contents(warehouse, stored.SALE_HEADERS, "cliente_id") == [(1,), (2,)]
    assert contents(warehouse, stored.SALE_LINES, "variante_id") == [(1,), (2,)]


def test_republishing_month_overwrites_only_its_partition(spark, shop, tmp_path):
    headers = [{}, {"fecha_hora": "2024-04-01"}]
    lines = [{"venta_id": sale_id} for sale_id in (1, 2, 3)]
    mart_dir = str(tmp_path / "mart")
    publish_sales_mart(
        spark, shop(ventas_cabecera=headers, ventas_detalle=lines), mart_dir
    )
    april_files = set(Path(mart_dir, "sale_month=2024-04").iterdir())

    updated_data_dir = shop(
        ventas_cabecera=headers,
        ventas_detalle=[{**row, "subtotal": 7} for row in lines],
    )
    publish_sales_mart(spark, updated_data_dir, mart_dir, month="2024-03")
    published_rows = collect_sorted_rows(
        spark.read.parquet(mart_dir), "sale_month", "revenue"
    )
    assert published_rows == [("2024-03", 7), ("2024-04", 10), ("undated", 10)]
    assert set(Path(mart_dir, "sale_month=2024-04").iterdir()) == april_files
    with pytest.raises(ValueError):
        publish_sales_mart(spark, updated_data_dir, mart_dir, month="../..")
