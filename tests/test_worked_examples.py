"""Report tests on small datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest

from tests.support.comparing import collect_sorted_rows
from trastienda.plans.retail.catalogue import expand_variants
from trastienda.queries import QUERIES
from trastienda.schemas.stored import COLORS, SIZES, VARIANTS
from trastienda.sources.geo_json import with_place_names
from trastienda.sources.tables import Tables


def make_stock_movement(
    type_id: int, quantity: float, day: str = "2024-03-01", **fields
) -> dict:
    return {
        "tipo_movimiento_id": type_id,
        "cantidad": quantity,
        "fecha_hora": day,
        **fields,
    }


@pytest.fixture
def result(spark, shop):
    return lambda name, *columns, **tables: collect_sorted_rows(
        QUERIES[name](spark, shop(**tables)), *columns
    )


def test_fifo_consumes_oldest_units_first(result):
    ledger = [
        make_stock_movement(2, 2, costo_unitario=10),
        make_stock_movement(2, 2, costo_unitario=20),
    ]
    ledger += [make_stock_movement(1, 3), make_stock_movement(1, 2)]
    costs = result(
        "fifo_cost_of_goods", "covered", "fifo_cost", stock_movimiento=ledger
    )
    assert costs == [(1, 20), (3, 2 * 10 + 20)]


def test_moving_average_cost_is_weighted_and_resets_at_zero_stock(result):
    sold_out = [make_stock_movement(2, 1, costo_unitario=99), make_stock_movement(1, 1)]
    restocked = [
        make_stock_movement(2, 4, costo_unitario=10),
        make_stock_movement(1, 1),
        make_stock_movement(2, 1, costo_unitario=30),
    ]
    [row] = result("moving_average_cost", stock_movimiento=sold_out + restocked)
    assert row[:2] == (1, 4) and row[2:] == pytest.approx(((3 * 10 + 30) / 4, 60))


def test_margin_cube_includes_all_grouping_sets(result):
    lines = [{}, {"venta_id": 2, "cantidad": 2, "subtotal": 30}]
    headers = [{}, {"canal_venta": "Presencial"}]
    columns = ("channel", "units", "revenue", "margin")
    cube = result(
        "sales_margin_cube", *columns, ventas_cabecera=headers, ventas_detalle=lines
    )
    expected_totals = [(None, 3, 40, 28), ("Presencial", 2, 30, 22), ("Web", 1, 10, 6)]
    assert cube == [row for row in expected_totals for _ in range(8)]


def test_price_change_uses_mean_of_product_master_prices(result):
    product_master = [{"precio_lista": 12}, {"precio_lista": 13}]
    changes = result("price_list_changes", maestro_productos=product_master)
    assert changes == [(1, "Remera lisa", 10, Decimal("12.5"), 0.25)]


def test_flags_returns_with_no_sale_or_excess_quantity(result):
    returns = {1: 1, 2: 2, 9: 1}
    ledger = [
        make_stock_movement(7, units, "2024-03-02", referencia_id=sale_id)
        for sale_id, units in returns.items()
    ]
    sales = {"ventas_cabecera": [{}, {}], "ventas_detalle": [{}, {"venta_id": 2}]}
    unsupported = result(
        "unsupported_returns", "sale_id", stock_movimiento=ledger, **sales
    )
    assert unsupported == [(2,), (9,)]


def test_idle_stock_threshold_includes_day_180(result):
    ledger = [
        make_stock_movement(2, 5, "2024-01-01", sucursal_id=branch) for branch in (1, 2)
    ]
    ledger += [
        make_stock_movement(1, 1, "2024-01-02", sucursal_id=2),
        make_stock_movement(3, 1, "2024-06-29"),
    ]
    assert result("idle_stock", stock_movimiento=ledger) == [(1, 1, 4, None, 180)]


def test_size_curves_compare_sales_and_stock_shares(result):
    ledger = [
        make_stock_movement(2, 4),
        make_stock_movement(1, 3),
        make_stock_movement(2, 4, variante_id=2),
        make_stock_movement(1, 1, variante_id=2),
    ]
    variants = [{}, {"talle_id": 2, "sku": "other"}]
    curves = result("size_curves", stock_movimiento=ledger, variantes=variants)
    assert curves == [(1, 1, 3, 1, 0.75, 0.25), (1, 2, 1, 3, 0.25, 0.75)]


def test_transfer_proposals_allocate_largest_surplus_to_largest_demand(result):
    surplus = [
        make_stock_movement(2, units, "2024-01-01", sucursal_id=branch)
        for branch, units in [(1, 2), (2, 5.5)]
    ]
    demand = [
        make_stock_movement(1, units, "2024-12-01", sucursal_id=branch)
        for branch, units in [(3, 3.5), (4, 4)]
    ]
    proposals = result("transfer_proposals", stock_movimiento=surplus + demand)
    assert proposals == [(1, 1, 4, 2, 2, 4), (1, 2, 3, 4, 5, 4), (1, 2, 4, 1, 5, 4)]


def test_receipt_matches_oldest_dispatch_from_another_branch_within_a_week(result):
    events = [
        (5, 1, 1),
        (5, 2, 2),
        (5, 1, 2),
        (6, 2, 9),
        (6, 2, 9),
        (5, 1, 10),
        (6, 1, None),
    ]
    ledger = [
        make_stock_movement(type_id, 1, day and f"2024-03-{day:02}", sucursal_id=branch)
        for type_id, branch, day in events
    ]
    columns = ("movement_id", "partner_id", "finding")
    assert result("reconcile_transfers", *columns, stock_movimiento=ledger) == [
        *[(1, None, "lost"), (2, None, "lost"), (3, 4, "paired"), (4, 3, "paired")],
        *[(5, None, "not_sent"), (6, None, "in_transit"), (7, None, "undated")],
    ]


def test_lead_times_are_measured_per_order_line(result):
    delivery_dates = [
        None,
        "2025-01-31",
        "2025-02-01",
        "2025-02-03",
        "2025-02-04",
        "2025-02-12",
    ]
    lines = [{"fecha_entrega": day} for day in delivery_dates] + [{"compra_id": 2}]
    lead_times = result(
        "supplier_lead_times", compras_cabecera=[{}, {}], compras_detalle=lines
    )
    assert lead_times == [(1, 4, 1, 1, 4.0, 2, 11, 11)]


def test_expand_variants_identifies_existing_variants(spark, shop):
    tables = Tables(spark, shop())
    products_df = spark.sql(
        "SELECT 1 AS product_id, 'Remera' AS name, array(1, 2) AS color_ids, array(1) AS size_ids"
    )
    expanded_df = expand_variants(
        products_df, *map(tables.read, (VARIANTS, COLORS, SIZES))
    )
    assert collect_sorted_rows(expanded_df) == [
        (1, 1, 1, "REM-AZU-M", 1),
        (1, 2, 1, None, None),
    ]


def test_json_parsing_allows_duplicate_keys_but_rejects_trailing_content(spark):
    # The response bodies are intentionally malformed.
    bodies = [
        '{"n":1,"n":2,"provincias":[{"nombre":"A"}]}',
        '{"provincias":[{"nombre":"A"}]},0]x',
    ]
    rows = [("provincias", body) for body in bodies]
    responses_df = spark.createDataFrame(rows, ["recurso", "cuerpo"])
    parsed_rows = collect_sorted_rows(with_place_names(responses_df), "names", "reason")
    assert parsed_rows == [(None, "invalid_json"), (["A"], None)]
