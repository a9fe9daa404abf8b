"""Test jobs that rely on foreign keys: deleting master data, merging duplicates and adding keys."""

from dataclasses import replace

import pytest

from tests.support.comparing import collect_sorted_rows
from tests.support.shop import LOOKUP_ENTRIES
from trastienda.errors import ConstraintViolation, InputError
from trastienda.plans.staging.sales import stage_sales
from trastienda.plans.upkeep.columns import add_keyed_column, append_rows
from trastienda.plans.upkeep.tables import replace_lookup_table
from trastienda.schemas import stored
from trastienda.schemas.model import ID, INT, TEXT, Field
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

MANUFACTURER_FIELD = Field(
    "fabricante_id", ID, parent="proveedores", key_name="fk_fabricante"
)


def make_lookup_entries(*extras: tuple[str, int, dict]) -> list[dict]:
    """Return the default lookup entries plus a modified copy for each (table, id, overrides)."""
    defaults = {entry["tabla"]: entry for entry in LOOKUP_ENTRIES}
    return [
        *LOOKUP_ENTRIES,
        *(
            {**defaults[table], "id": key, **overrides}
            for table, key, overrides in extras
        ),
    ]


def choice(spark, *rows: tuple[str, int]):
    values_sql = ", ".join(map(str, rows))
    return spark.sql(f"SELECT * FROM VALUES {values_sql} chosen(table_name, row_key)")


def products(spark, *manufacturer_ids: int | str):
    """Build one product row per `fabricante_id` value, with product ids starting at 2."""
    values_sql = ", ".join(
        f"({key}L, 'p{key}', {fk})" for key, fk in enumerate(manufacturer_ids, 2)
    )
    defaults_sql = "1L AS categoria_id, 10.0 AS precio_lista"
    return spark.sql(
        f"SELECT *, {defaults_sql} FROM VALUES {values_sql} made(id, nombre, fabricante_id)"
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_supplier_referenced_by_orders_cannot_be_removed(shop, warehouse_on, tmp_path):
    suppliers_csv = tmp_path / "proveedores.csv"
    suppliers_csv.write_text("id,nombre,cuit,localidad_id\n2,Hilos,2,1\n")
    with pytest.raises(
        ConstraintViolation, match="in_use:ordenes_compra_cabecera.proveedor_id"
    ):
        replace_lookup_table(str(suppliers_csv), stored.SUPPLIERS, warehouse_on(shop()))


def test_appended_lines_can_reference_same_batch_header_unless_rejected(
    spark, shop, staging, warehouse_on
):
    headers = [{"id": 2, "ticket_nro": 2, "fecha_hora": "2024-05-01"}, {"id": 3}]
    lines = [
        {"id": key, "venta_id": sale_id}
        for key, sale_id in [(2, 2), (3, 3), (4, 2), (4, 2)]
    ]
    source = Tables(spark, shop(ventas_cabecera=headers, ventas_detalle=lines))
    fact_tables = (stored.SALE_HEADERS, stored.SALE_LINES)
    warehouse = warehouse_on(shop())
    append_rows(
        {table: source.read(table) for table in fact_tables}, staging, warehouse
    )
    assert [
        collect_sorted_rows(staging.rejected(f"append_{table.name}"), "id", "reason")
        for table in fact_tables
    ] == [
        [(3, "repeated:ticket_nro")],
        [(3, "unknown:venta_id"), (4, "repeated:id"), (4, "repeated:id")],
    ]
    assert collect_sorted_rows(
        warehouse.read(stored.SALE_LINES, ["2024-05"]), "id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "change",
    [
        {"type": INT},
        {"parent": "colores"},
        {"name": "otro_id"},
        {"name": "a b", "key_name": "fk_otro"},
        {"name": "otro_id", "key_name": "fk_otro", "type": TEXT},
        {"name": "otro_id", "key_name": "fk_otro", "parent": "nada"},
    ],
)
def test_conflicting_or_invalid_schema_change_is_rejected(shop, warehouse_on, change):
    warehouse = warehouse_on(shop())
    add_keyed_column(warehouse, stored.PRODUCTS, MANUFACTURER_FIELD)
    with pytest.raises(InputError):
        add_keyed_column(
            warehouse, stored.PRODUCTS, replace(MANUFACTURER_FIELD, **change)
        )
