"""Test placing and closing purchase orders, and reconciling stock transfers."""

from datetime import date, datetime, timedelta

from tests.support.comparing import collect_sorted_rows, fetch_sql_rows
from trastienda.plans.loading.order_book import close_orders, place_orders
from trastienda.plans.stock.transfers import reconcile_transfers
from trastienda.schemas.stored import PURCHASE_HEADERS, PURCHASE_LINES, STOCK_MOVEMENTS


def test_close_orders_is_idempotent(shop, staging, warehouse_on):
    data_dir = shop(
        compras_raw=[{}, {"orden_compra_id": 71}, {"orden_compra_id": 72}],
        compras_cabecera=[
            {},
            {},
            {"orden_compra_nro": 71, "estado_pedido": "Cancelado"},
        ],
        compras_detalle=[{}, {"variante_id": 9}, {"compra_id": 2}],
        stock_movimiento=[],
    )
    warehouse = warehouse_on(data_dir)
    now = datetime(2026, 1, 1)
    for expected in (1, 0):
        metrics = close_orders(
            f"{data_dir}/compras_raw.parquet", staging, warehouse, now
        ).report
        assert (
            metrics["closed"]
            == metrics["movements"]
            == metrics["rejected_lines"]
            == expected
        )
    statuses = collect_sorted_rows(
        warehouse.read(PURCHASE_HEADERS), "id", "estado_pedido", "total_compra"
    )
    assert statuses == [(1, "Recibido", 20), (2, "Pendiente", 20), (3, "Cancelado", 20)]
    assert collect_sorted_rows(warehouse.read(STOCK_MOVEMENTS).drop("id")) == [
        (1, 1, 2, 5, 4, now, 1, None)
    ]
    rejected = collect_sorted_rows(
        staging.rejected("update_order_statuses_reports"), "order_nro", "reason"
    )
    assert rejected == [(71, "conflict"), (72, "not_stored")]


def test_place_orders_is_idempotent_per_day_and_applies_defaults(
    shop, staging, warehouse_on
):
    variants = [{"stock_minimo": 4}, {"stock_minimo": 1, "sku": "X"}]
    data_dir = shop(productos=[{"activo": True}], variantes=variants)
    warehouse = warehouse_on(data_dir)
    today = date(2026, 1, 5)
    for expected in (1, 0):
        metrics = place_orders(
            f"{data_dir}/compras_raw.parquet", staging, warehouse, today
        ).report
        assert metrics["orders"] == metrics["lines"] == expected
    assert collect_sorted_rows(warehouse.read(PURCHASE_HEADERS))[1:] == [
        (2, 71, 1, today, "Pendiente", 12)
    ]
    assert collect_sorted_rows(warehouse.read(PURCHASE_LINES))[1:] == [
        (2, 2, 1, 3, 4, None, None, None)
    ]
    rejected = collect_sorted_rows(
        staging.rejected("place_purchase_orders"), "variant_id", "reason"
    )
    assert rejected == [(2, "no_supplier")]


def test_transfer_pairing_matches_sequential_fifo_reference(spark, awkward_dir):
    transfers_sql = (
        "SELECT id, variante_id, cantidad, sucursal_id, fecha_hora FROM stock_movimiento"
        " WHERE tipo_movimiento_id = {} AND fecha_hora IS NOT NULL ORDER BY fecha_hora, id"
    )
    unmatched_dispatches = fetch_sql_rows(awkward_dir, transfers_sql.format(5))
    expected = []
    for arrival in fetch_sql_rows(awkward_dir, transfers_sql.format(6)):
        for dispatch in unmatched_dispatches:
            within_window = (
                timedelta(0) <= arrival[4] - dispatch[4] <= timedelta(hours=168)
            )
            if (
                within_window
                and dispatch[1:3] == arrival[1:3]
                and dispatch[3] != arrival[3]
            ):
                unmatched_dispatches.remove(dispatch)
                expected += [(arrival[0], dispatch[0]), (dispatch[0], arrival[0])]
                break
    paired_df = reconcile_transfers(spark, awkward_dir).filter("finding = 'paired'")
    assert len(expected) > 30 and collect_sorted_rows(
        paired_df, "movement_id", "partner_id"
    ) == sorted(expected)
