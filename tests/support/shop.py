"""Minimal shop dataset with one valid default row per table, so tests specify only overrides.

All names, IDs and addresses are synthetic.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trastienda.schemas import raw, stored
from trastienda.schemas.model import Table

SKU = "REM-AZU-M"
DNI = "100"

DEFAULT_ROWS = {
    raw.POS_EXPORT: {
        "ticket_nro": 500,
        "fecha_hora": "2025-03-01 10:00:00",
        "dni_cliente": DNI,
        "sucursal": "Centro",
        "canal": "Web",
        "empleado_id": 1,
        "metodo_pago_id": 1,
        "sku_variante": SKU,
        "cantidad": 1,
        "costo_unitario_historico": 4,
        "precio_unitario_cobrado": 10,
        "subtotal": 10,
    },
    raw.PURCHASE_EXPORT: {
        "orden_compra_id": 70,
        "proveedor_id": 1,
        "fecha_pedido": "2025-02-01",
        "estado_pedido": "Recibido",
        "sku_variante": SKU,
        "cantidad": 5,
        "costo_unitario_pactado": 4,
    },
    raw.PRODUCT_MASTER: {
        "categoria": "Remeras",
        "producto": "Remera lisa",
        "color": "Azul",
        "talle": "M",
        "precio_lista": 10,
        "sku": SKU,
        "stock_minimo": 2,
        "activo": True,
    },
    raw.CUSTOMER_SHEET: {
        "nombre": "Ana",
        "apellido": "Paz",
        "dni": "200",
        "id_localidad": 1,
    },
    raw.GEO_RESPONSES: {
        "recurso": "provincias",
        "cuerpo": '{"provincias": [{"nombre": "Sur"}]}',
    },
    stored.CUSTOMERS: {
        "nombre": "Luz",
        "apellido": "Gil",
        "dni": DNI,
        "localidad_id": 1,
    },
    stored.PRODUCTS: {"categoria_id": 1, "nombre": "Remera lisa", "precio_lista": 10},
    stored.VARIANTS: {"producto_id": 1, "talle_id": 1, "color_id": 1, "sku": SKU},
    stored.SALE_HEADERS: {
        "ticket_nro": 1,
        "fecha_hora": "2024-03-01 10:00:00",
        "cliente_id": 1,
        "sucursal_id": 1,
        "empleado_id": 1,
        "metodo_pago_id": 1,
        "canal_venta": "Web",
        "total_venta": 10,
    },
    stored.SALE_LINES.without("seq_origen"): {
        "venta_id": 1,
        "variante_id": 1,
        "cantidad": 1,
        "precio_unitario_cobrado": 10,
        "costo_unitario_historico": 4,
        "subtotal": 10,
    },
    stored.STOCK_MOVEMENTS: {
        "variante_id": 1,
        "sucursal_id": 1,
        "tipo_movimiento_id": 2,
        "cantidad": 1,
        "fecha_hora": "2024-03-01 10:00:00",
    },
    stored.PURCHASE_HEADERS: {
        "orden_compra_nro": 70,
        "proveedor_id": 1,
        "fecha_pedido": "2025-02-01",
        "estado_pedido": "Pendiente",
        "total_compra": 20,
    },
    stored.PURCHASE_LINES.without("seq_origen"): {
        "compra_id": 1,
        "variante_id": 1,
        "cantidad": 5,
        "costo_unitario_pactado": 4,
    },
    stored.COMBINED_LOOKUPS: {"id": 1},
}

_YEAR_2025 = {"fecha_inicio": "2025-01-01", "fecha_fin": "2025-12-31"}

LOOKUP_ENTRIES = [
    {"tabla": "provincias", "nombre": "Norte"},
    {"tabla": "localidades", "nombre": "Alta", "provincia_id": 1},
    {"tabla": "categorias", "nombre": "Remeras"},
    {"tabla": "talles", "nombre": "M"},
    {"tabla": "colores", "nombre": "Azul"},
    {"tabla": "sucursales", "nombre": "Centro", "localidad_id": 1},
    {
        "tabla": "empleados",
        "nombre": "Teo",
        "apellido": "Rey",
        "sucursal_id": 1,
        "cargo": "Caja",
    },
    {"tabla": "metodos_pago", "nombre": "Efectivo"},
    {"tabla": "proveedores", "nombre": "Telas", "cuit": "1", "localidad_id": 1},
    {"tabla": "promociones", "nombre": "Saldos", "valor_descuento": 1, **_YEAR_2025},
    {"tabla": "campanias_marketing", "nombre": "Verano", **_YEAR_2025},
]


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in defaults and numbering id/seq keys from 1."""
    schema = to_arrow_schema(table.schema)
    key_column = table.key if table.key in ("id", "seq") else None
    full_rows = [
        {key_column: number, **DEFAULT_ROWS[table], **row}
        for number, row in enumerate(rows, start=1)
    ]
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in full_rows]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write each table to Parquet with its given rows or the defaults. Skip tables mapped to None."""
    output_dir.mkdir(exist_ok=True)
    for table in DEFAULT_ROWS:
        default_rows = LOOKUP_ENTRIES if table is stored.COMBINED_LOOKUPS else [{}]
        if (rows := rows_by_table.get(table.snapshot_name, default_rows)) is not None:
            pq.write_table(
                make_arrow_table(table, rows),
                output_dir / f"{table.snapshot_name}.parquet",
            )
    return str(output_dir)


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return datetime.fromisoformat(value) if pa.types.is_timestamp(data_type) else value
