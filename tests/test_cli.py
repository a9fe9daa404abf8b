"""End-to-end CLI tests, including an initial load from CSV and Excel. All data is synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import collect_sorted_rows
from tests.support.shop import make_arrow_table
from tests.support.workbooks import write_workbook
from trastienda.cli import main
from trastienda.queries import QUERIES
from trastienda.schemas import stored
from trastienda.schemas.raw import PURCHASE_EXPORT
from trastienda.sources.warehouse import Warehouse

RESPONSES_CSV = """recurso,provincia,cuerpo
provincias,,"{""provincias"": [{""nombre"": ""Norte""}]}"
localidades,Norte,"{""localidades"": [{""nombre"": ""Alta""}]}"
"""

LOOKUP_CSVS = {
    "categorias": "id,nombre\n1,Remeras",
    "talles": "id,descripcion\n1,unico",
    "colores": "id,descripcion\n1,Índigo",
    "metodos_pago": "id,nombre\n1,Efectivo",
    "sucursales": "id,nombre,localidad_id\n1,Centro,1",
    "empleados": "id,nombre,apellido,sucursal_id\n1,Teo,Rey,1",
    "proveedores": "id,razon_social,cuit,localidad_id\n1,Telas,30-1,1",
}

ORDERS_CSV = """orden_compra_id,proveedor_id,fecha_pedido,estado_pedido,sku_variante,cantidad,\
costo_unitario_pactado
1,1,2025-01-13,Recibido,REM-ÍND-unico,2,10.50
1,1,2025-01-13,Recibido,REM-ÍND-unico,3,0.1
1,1,2025-01-13,Recibido,REM-ÍND-unico,0,9
"""

TICKETS_CSV = """ticket_nro,fecha_hora,dni_cliente,sucursal,empleado_id,metodo_pago_id,sku_variante,\
cantidad,costo_unitario_historico,precio_unitario_cobrado,subtotal
1,2025-02-01 10:00:00,123.0,Centro,1,1,REM-ÍND-unico,2,8,20,40
"""

PRODUCT_MASTER_ROWS = [
    "Categoria Producto Descripcion Color Talle Precio_Lista SKU Stock_Minimo Activo".split(),
    ["Remeras", "Remera", "lisa", "Índigo", "unico", 20, "REM-ÍND-unico", 4, True],
]

CUSTOMER_ROWS = [
    "nombre apellido dni email fecha_nacimiento id_localidad genero".split(),
    ["Ana", "Paz", 123, "ana@a.test", date(1990, 1, 1), 1, "X"],
]


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and parses its JSON output."""

    def run_command(*args, **options):
        flags = [f"--{name}={value}" for name, value in options.items()]
        assert main([*args, *flags]) == 0, capsys.readouterr().err
        return json.loads(capsys.readouterr().out)

    return run_command


def test_end_to_end_from_raw_files_to_reports(spark, run, tmp_path, capsys):
    warehouse, staging, raw = (
        tmp_path / name for name in ("warehouse", "staging", "raw")
    )
    write_workbook(raw / "maestro_productos.xlsx", PRODUCT_MASTER_ROWS)
    write_workbook(raw / "clientes_raw" / "2025.xlsx", CUSTOMER_ROWS)
    csv_contents = {
        "geo_respuestas": RESPONSES_CSV,
        "compras_raw": ORDERS_CSV,
        "ventas_raw": TICKETS_CSV,
        **LOOKUP_CSVS,
    }
    for name, text in csv_contents.items():
        (raw / f"{name}.csv").write_text(text, encoding="utf-8")

    assert run("create", warehouse=warehouse)["tipo_movimiento"] == 7
    load_branches_args = ["set-list", "sucursales", f"--input={raw}/sucursales.csv"]
    assert main([*load_branches_args, f"--warehouse={warehouse}"]) == 1
    assert "unknown:localidad_id" in capsys.readouterr().err
    run(
        "load-geography",
        input=raw / "geo_respuestas.csv",
        staging=staging,
        warehouse=warehouse,
    )
    for name in LOOKUP_CSVS:
        run("set-list", name, input=raw / f"{name}.csv", warehouse=warehouse)

    metrics = run("refresh", "--strict", raw=raw, staging=staging, warehouse=warehouse)
    assert (metrics["purchases"]["lines"], metrics["sales"]["lines"]) == (2, 1)
    assert run("post", staging=staging, warehouse=warehouse)["movements"] == 3

    tables = Warehouse(spark, str(warehouse))
    assert str(tables.read(stored.PURCHASE_HEADERS).first().total_compra) == "21.30"
    assert tables.read(stored.EMPLOYEES).first().fecha_ingreso is not None
    assert run("query", "audit_warehouse", data=warehouse, csv=tmp_path / "audit") == {
        "rows": 0
    }
    run("query", "low_stock", data=warehouse, parquet=tmp_path / "low")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "low"))) == [
        (1, "REM-ÍND-UNICO", 4, 3, 1)
    ]


def test_stream_resumes_after_table_compaction(spark, run, shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).inherit(shop()).root
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for quantity in (1, 2):
        lines = make_arrow_table(PURCHASE_EXPORT, [{}, {"cantidad": quantity}])
        pq.write_table(lines, inbox / f"{quantity}.parquet")
        assert run("stream", "purchases", inbox=inbox, warehouse=warehouse) == {
            "rows": 2
        }
        run("compact", "live_purchase_lines", warehouse=warehouse)
    export_metrics = run(
        "table", "live_purchase_lines", warehouse=warehouse, csv=tmp_path / "lines"
    )
    assert export_metrics == {"rows": 3}


def test_purchase_order_and_maintenance_commands(spark, run, shop, tmp_path):
    data_dir = shop(productos=[{"activo": True}], variantes=[{"stock_minimo": 9}])
    warehouse = tmp_path / "warehouse"
    deletions_csv = tmp_path / "chosen.csv"
    paths = {
        "input": f"{data_dir}/compras_raw.parquet",
        "staging": tmp_path,
        "warehouse": warehouse,
    }
    assert (
        len(run("create", "--order-book", snapshot=data_dir, warehouse=warehouse)) == 21
    )
    assert run("close-orders", **paths)["movements"] == 1
    assert run("place-orders", date="2026-01-05", **paths)["orders"] == 1
    deletions_csv.write_text("kind,document_id\npurchase,1\n")
    assert (
        run("delete", input=deletions_csv, warehouse=warehouse)["purchase"][
            "deleted_lines"
        ]
        == 1
    )
    assert run("compact", warehouse=warehouse)["stock_movimiento"] == {
        "files": 0,
        "rows": 0,
    }
    purchase_lines_df = Warehouse(spark, str(warehouse)).read(stored.PURCHASE_LINES)
    assert collect_sorted_rows(purchase_lines_df, "compra_id", "cantidad") == [
        (2, 9 - 1 - 5)
    ]


def test_query_options(spark, shop, capsys):
    command = ["query", "shift_sale_times", f"--data={shop()}"]
    assert main([*command, "--set", "days=-1", "--set", "minutes=5"]) == 0
    assert "2024-02-29 10:05:00" in capsys.readouterr().out
    assert main([*command, "--set", "weeks=1"]) == 1


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_delivery_foreign_key_and_master_data_commands(spark, run, shop, tmp_path):
    data_dir = shop(compras_raw=[{"orden_compra_id": 71}], clientes=[{}, {"dni": "2"}])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).inherit(data_dir).root
    paths = {"staging": tmp_path / "staging", "warehouse": warehouse}

    def write_input(name: str, text: str):
        (tmp_path / name).write_text(text)
        return tmp_path / name

    assert (
        run("purchase-cycle", input=f"{data_dir}/compras_raw.parquet", **paths)[
            "movements"
        ]
        == 1
    )
    dates_csv = write_input("dates.csv", "line_id,fecha_entrega\n1,2025-02-09\n")
    assert run("set-delivery-dates", input=dates_csv, **paths)["dated"] == 1
    assert run("receive", "--cut-off=2025-02-09", **paths)["closed"] == 1

    fk_options = {"key": "fk_color", "parent": "colores", "warehouse": warehouse}
    assert run("add-column", "talles", "color_id", **fk_options)["column_added"]
    sizes_csv = write_input("sizes.csv", "id,nombre,color_id\n2,L,1\n3,XL,9\n")
    assert run("append", "talles", input=sizes_csv, **paths)["talles"] == {
        "appended": 1,
        "rejected": 1,
    }
    deletions_csv = write_input(
        "chosen.csv", "table_name,row_key\nclientes,1\nclientes,2\n"
    )
    assert run("delete-master", input=deletions_csv, **paths) == {
        "deleted": {"clientes": 1},
        "refused": 1,
    }
    assert run("merge-duplicates", warehouse=warehouse) == {
        "deleted": {},
        "changed_rows": {},
    }
