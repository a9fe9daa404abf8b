"""Test that each received order line is posted exactly once, whichever jobs process the order."""

from datetime import date, datetime

import pytest

from tests.support.comparing import collect_sorted_rows
from trastienda.errors import ConcurrentCommit
from trastienda.plans.loading.deliveries import (
    receive_deliveries,
    record_delivery_dates,
)
from trastienda.plans.loading.order_book import close_orders
from trastienda.plans.staging.purchases import stage_purchases
from trastienda.schemas.stored import PURCHASE_HEADERS, PURCHASE_LINES, STOCK_MOVEMENTS
from trastienda.sources.warehouse import Warehouse

NOW = datetime(2026, 1, 1)
ORDERED = datetime(2025, 2, 1)
PENDING = {"estado_pedido": "Pendiente"}


def write_purchase_export(shop, *lines: dict) -> str:
    return f"{shop(compras_raw=lines)}/compras_raw.parquet"


def collect_stock_inflows(warehouse: Warehouse) -> list[tuple]:
    latest = Warehouse(warehouse.spark, warehouse.root)
    return collect_sorted_rows(latest.read(STOCK_MOVEMENTS), "cantidad", "fecha_hora")


def collect_order_statuses(warehouse: Warehouse) -> list[tuple]:
    latest = Warehouse(warehouse.spark, warehouse.root)
    return collect_sorted_rows(
        latest.read(PURCHASE_HEADERS), "orden_compra_nro", "estado_pedido"
    )


def test_order_lines_are_received_incrementally(spark, shop, staging, warehouse_on):
    lines = [
        {"cantidad": 1, "fecha_entrega": "2025-03-01"},
        {"cantidad": 2},
        {"variante_id": 9, "fecha_entrega": "2025-04-01"},
    ]
    warehouse = warehouse_on(shop(stock_movimiento=[], compras_detalle=lines))
    metrics = receive_deliveries(date(2025, 3, 1), staging, warehouse)
    assert metrics == {"closed": 0, "movements": 1, "rejected": 0}

    deliveries_df = spark.sql(
        "SELECT seq, line_id, date(day) AS fecha_entrega FROM VALUES (1, 2, '2027-01-01'),"
        " (2, 2, '2025-01-05'), (3, 1, '2025-03-02'), (4, 9, '2025-03-02'), (5, 3, NULL),"
        " (6, 1, '2025-03-01') reports(seq, line_id, day)"
    )
    assert record_delivery_dates(deliveries_df, staging, warehouse) == {
        "dated": 1,
        "rejected": 3,
    }
    rejected = collect_sorted_rows(
        staging.rejected("record_delivery_dates"), "seq", "reason"
    )
    assert rejected == [
        (3, "already_received"),
        (4, "unknown_line"),
        (5, "missing_data"),
    ]

    for expected in (1, 0):
        metrics = receive_deliveries(date(2025, 4, 1), staging, warehouse)
        assert metrics == {
            "closed": expected,
            "movements": expected,
            "rejected": expected,
        }
    assert collect_stock_inflows(warehouse) == [
        (1, datetime(2025, 3, 1)),
        (2, datetime(2025, 1, 5)),
    ]
    assert collect_order_statuses(warehouse) == [(70, "Recibido")]
    assert collect_sorted_rows(warehouse.read(PURCHASE_LINES), "id", "cantidad") == [
        (1, 1),
        (2, 2),
        (3, 5),
    ]


def test_closing_partly_received_order_posts_only_pending_lines(
    spark, shop, staging, warehouse_on
):
    lines = [{"cantidad": 1, "fecha_entrega": "2025-03-01"}, {"cantidad": 2}]
    warehouse = warehouse_on(shop(stock_movimiento=[], compras_detalle=lines))
    stale_warehouse = Warehouse(spark, warehouse.root)
    receive_deliveries(date(2025, 3, 1), staging, warehouse)
    with pytest.raises(ConcurrentCommit):
        close_orders(write_purchase_export(shop, {}), staging, stale_warehouse, NOW)
    close_orders(write_purchase_export(shop, {}), staging, warehouse, NOW)
    assert collect_stock_inflows(warehouse) == [(1, datetime(2025, 3, 1)), (2, NOW)]
