"""Generate small edge-case tables with many nulls, ties, boundary values and hot keys.

All data is synthetic, including the corrupted text and personal details.
"""

import json
from collections.abc import Sequence
from random import Random

_EDGE_CASE_RATE = 0.07

_DNIS = ["100"] * 8 + [str(number) for number in range(101, 116)]
_EDGE_CASE_DNIS = [
    None,
    "",
    " 101\xa0",
    "00102",
    "103.0",
    "103.00",
    "1.04",
    "0",
    "9" * 19,
    "١٠١",
    "-5",
]
_SKUS = ["REM-AZU-M"] * 5 + [
    "REM-AZU-L",
    "REM-AZU-XL",
    "PAN-ÍND-M",
    "GOR-AA-U",
    "A",
    "😀-M",
    "X-1",
]
_EDGE_CASE_SKUS = [
    None,
    "",
    "\t",
    " rem-azu-m\n",
    "pan-índ-m",
    "REM-AZU-",
    "GOR-AAA-U",
    "B",
    "Z" * 51,
]
_DAYS = ["2024-02-29", "2024-03-10", "2024-12-31", "2025-01-01", "2025-03-09"]
_EDGE_CASE_DAYS = [
    None,
    "",
    "2025-02-30",
    "2025-1-1",
    "2025-01-01 24:00:00",
    "2025-01-01\n",
    "1/2/2025",
]
# On the second and last dates in _DAYS, 02:30 falls in New York's daylight saving time gap.
_TIMES = [f"{day}{time}" for day in _DAYS for time in ("", " 02:30:00", "T23:59:59")]
_STORED_TIMES = [
    *_TIMES,
    "2023-02-28 12:00:00.000001",
    "2023-03-01",
    "2023-12-31 23:30:00",
]
_AMOUNTS = ["10", "2.675", "0.005", "19.9949", "0"]
_EDGE_CASE_AMOUNTS = [
    None,
    "-0.004",
    "-7.125",
    "9999999999.995",
    "999999999999.9999",
    "100000000",
]
_MONEY = ["10.00", "0.01", "2.50", "0", "33.33"]
_NAMES = ["Ana", "Íñigo", "Zoe", "ana"]
_EDGE_CASE_NAMES = ["", " Ana ", 'A "B", C\r\nD\\', "😀", "Ａ", "N" * 101, "_x0041_"]
_EMAILS = (
    [None] * 6
    + ["no@tienda.test"] * 6
    + [f"c{number}@tienda.test" for number in range(40)]
)
_EDGE_CASE_EMAILS = ["", " C1@Tienda.test", "e" * 151]
_PRODUCTS = ["Remera"] * 3 + ["Remerón", "Pantalón", "Go", "Buzo"]
_RESPONSE_BODIES = [
    None,
    "<html>",
    '{"error": 1}',
    '{"localidades": [{"nombre": "Cor',
    '{"provincias": 3}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)

    def pick(typical: Sequence, edge_cases: Sequence = (None,)):
        return rng.choice(edge_cases if rng.random() < _EDGE_CASE_RATE else typical)

    def skewed_id(count: int, edge_cases: Sequence = (99,)):
        return pick([1] * (count // 2) + list(range(1, count + 1)), edge_cases)

    def make_rows(key: str, count: int, row_factory) -> list[dict]:
        step = 3 if key == "seq" else 1
        rows = [
            {key: step * number, **row_factory(number)}
            for number in range(1, count + 1)
        ]
        return rng.sample(rows, count)

    def make_lookup_rows(
        table_name: str, names: Sequence, extra_fields_factory=dict
    ) -> list[dict]:
        numbered = enumerate(names, start=1)
        return [
            {
                "tabla": table_name,
                "id": row_id,
                "nombre": name,
                **extra_fields_factory(),
            }
            for row_id, name in numbered
        ]

    def make_date_range() -> dict:
        return {
            "fecha_inicio": pick(_DAYS[:3]),
            "fecha_fin": pick([*_DAYS, "9999-12-31"]),
        }

    def make_pos_line(_) -> dict:
        return {
            "ticket_nro": pick([40] * 50 + list(range(20, 120)), [None, 0, -3]),
            "fecha_hora": pick(_TIMES, _EDGE_CASE_DAYS),
            "dni_cliente": pick(_DNIS, _EDGE_CASE_DNIS),
            "sucursal": pick(
                ["Centro", "Sur", ""], [None, "Centro ", "a\nb", "S" * 101]
            ),
            "canal": pick(["Web", "Presencial"], [None, "web", ""]),
            "empleado_id": skewed_id(6, (None, 99)),
            "metodo_pago_id": skewed_id(2, (None, 99)),
            "campania_id": pick([None, None, 1, 2], [99]),
            "promocion_id": pick([None, None, 1, 2], [None, 99]),
            "sku_variante": pick(_SKUS, _EDGE_CASE_SKUS),
            "cantidad": pick([1, 2, 3], [None, 0, -1, 2_000_000_000]),
            "costo_unitario_historico": pick(_AMOUNTS, _EDGE_CASE_AMOUNTS),
            "precio_unitario_cobrado": pick(_AMOUNTS, _EDGE_CASE_AMOUNTS),
            "subtotal": pick(_AMOUNTS, _EDGE_CASE_AMOUNTS),
        }

    def make_raw_purchase_line(_) -> dict:
        return {
            "orden_compra_id": skewed_id(50, (None, 0, 2**60)),
            "proveedor_id": skewed_id(3, (None, 99)),
            "fecha_pedido": pick(_TIMES, _EDGE_CASE_DAYS),
            "estado_pedido": pick(
                ["Recibido", "Pendiente", "Cancelado"], [None, "recibido"]
            ),
            "sku_variante": pick([*_SKUS, *_EDGE_CASE_SKUS]),
            "cantidad": pick([1, 2], [None, 0, -1, 2_000_000_000]),
            "costo_unitario_pactado": pick(_AMOUNTS, _EDGE_CASE_AMOUNTS),
        }

    def make_product_master_row(number: int) -> dict:
        return {
            "categoria": pick(
                ["Remeras", "Abrigos", " Remeras "], [None, " ", "remeras"]
            ),
            "producto": pick(_PRODUCTS, [None, "", "\xa0Remera", "P" * 151]),
            "descripcion": pick([None, "", ' dos, "líneas"\n aquí ', "lisa"]),
            "color": pick(["Azul", "Índigo"], [None, "Azul ", "C" * 51]),
            "codigo_hex": pick(["#00aaFF"], [None, "#00AAFF\n", "00AAFF"]),
            "talle": pick(["M", "único"], [None, "m"]),
            "precio_lista": pick(_AMOUNTS, _EDGE_CASE_AMOUNTS),
            "costo_estimado": pick(_AMOUNTS, _EDGE_CASE_AMOUNTS),
            "sku": pick([rng.choice(_SKUS), f"n-{number}"], _EDGE_CASE_SKUS),
            "stock_minimo": pick(["0", "2.9", "-0.5"], [None, "-1"]),
            "activo": rng.choice([True, False, None, None]),
        }

    def make_raw_customer(number: int) -> dict:
        return {
            "id_cliente": pick([number]),
            "nombre": pick(_NAMES, [None, *_EDGE_CASE_NAMES]),
            "apellido": pick(_NAMES, [None, *_EDGE_CASE_NAMES]),
            "dni": pick(
                [rng.choice(_DNIS), "100", str(1000 + number)], _EDGE_CASE_DNIS
            ),
            "email": pick(_EMAILS, _EDGE_CASE_EMAILS),
            "fecha_nacimiento": pick(["1980-02-29", "2030-01-01"]),
            "direccion": pick(_EDGE_CASE_NAMES),
            "id_localidad": skewed_id(2, (None, 99)),
            "fecha_alta": pick(_DAYS),
            "genero": pick("FMX", [None, "f", " F", ""]),
        }

    def make_geo_response() -> dict:
        resource = pick(["provincias", "localidades", "localidades"], ["calles"])
        place_names = ["Norte", "Este", "Alta", "Ñu", " Alta", "", None, 7, "L" * 101]
        body = json.dumps(
            {resource: [{"nombre": name} for name in rng.choices(place_names, k=3)]}
        )
        return {
            "recurso": resource,
            "provincia": rng.choice(["Norte", "Este", "Oeste", None]),
            "cuerpo": rng.choice(
                [body] * 12
                + [f"{body} junk", body.replace('"', "'"), *_RESPONSE_BODIES]
            ),
        }

    def make_customer(number: int) -> dict:
        return {
            "nombre": rng.choice([*_NAMES, *_EDGE_CASE_NAMES]),
            "apellido": rng.choice(["Paz", "😀", "Ａ", ""]),
            "dni": str(99 + number),
            "email": pick(_EMAILS[:16], _EDGE_CASE_EMAILS),
            "fecha_nacimiento": rng.choice(
                [None, "1964-02-29", "2006-03-10", "2030-01-01"]
            ),
            "genero": rng.choice(["Femenino", "otro", "Otro", None]),
            "localidad_id": skewed_id(3),
            "fecha_alta": pick(_STORED_TIMES),
        }

    def make_product(_) -> dict:
        return {
            "categoria_id": skewed_id(3),
            "nombre": rng.choice(_PRODUCTS[:-1]),
            "descripcion": rng.choice([None, ""]),
            "precio_lista": rng.choice(_MONEY),
            "activo": rng.choice([True, True, False, None]),
        }

    def make_variant(number: int) -> dict:
        return {
            "producto_id": skewed_id(8),
            "talle_id": skewed_id(3),
            "color_id": skewed_id(3),
            "sku": [*dict.fromkeys(_SKUS), *(f"N-{i}" for i in range(20))][number - 1],
            "stock_minimo": rng.choice([None, 0, 1, 5]) if number < 10 else 3,
        }

    def make_sale_header(_) -> dict:
        return {
            "ticket_nro": skewed_id(30, (None,)),
            "fecha_hora": pick(_STORED_TIMES),
            "cliente_id": skewed_id(12),
            "sucursal_id": skewed_id(3),
            "empleado_id": skewed_id(6),
            "metodo_pago_id": skewed_id(2),
            "campania_id": pick([None, 1], [99]),
            "canal_venta": pick(["Web", "Presencial"], [None, "web"]),
            "total_venta": pick(_MONEY, ["-1", "9999999999.99"]),
        }

    def make_sale_line(_) -> dict:
        return {
            "venta_id": skewed_id(60, (61, 99)),
            "variante_id": skewed_id(20),
            "cantidad": pick([1, 2, 3], [0, -1, 2_000_000_000]),
            "precio_unitario_cobrado": pick(_MONEY, ["9999999999.99"]),
            "costo_unitario_historico": pick(_MONEY, ["9999999999.99"]),
            "subtotal": pick(_MONEY, ["-10"]),
            "promocion_id": pick([None, 1, 2, 3], [99]),
        }

    def make_movement(_) -> dict:
        return {
            "variante_id": skewed_id(4),
            "sucursal_id": skewed_id(2),
            "tipo_movimiento_id": pick([1, 1, 2, 2, 2, 3, 4, 5, 6, 7], [0, 8]),
            "cantidad": pick(["1", "2", "0.25", "3"], ["0", "-1"]),
            "costo_unitario": pick(_MONEY, [None, "99999999.99"]),
            "fecha_hora": pick(_STORED_TIMES),
            "referencia_id": skewed_id(60, (None, 99)),
        }

    def make_employee_fields() -> dict:
        role = rng.choice(["Caja", "Caja", "Supervisor", "supervisor", None])
        return {
            "cargo": role,
            "sucursal_id": skewed_id(4),
            "fecha_ingreso": pick([*_DAYS, None]),
        }

    def make_promotion_fields() -> dict:
        discount_type = rng.choice(
            ["Porcentaje", "Porcentaje", "Monto Fijo", "3x2", None]
        )
        return {
            "tipo_descuento": discount_type,
            "valor_descuento": pick(["2.5", "150", None]),
            **make_date_range(),
        }

    def make_purchase_header(_) -> dict:
        return {
            "orden_compra_nro": skewed_id(50, (None,)),
            "proveedor_id": skewed_id(3),
            "fecha_pedido": pick(_DAYS),
            "estado_pedido": pick(
                ["Pendiente"] * 3 + ["Recibido", "Cancelado"], [None, "otro"]
            ),
            "total_compra": pick(_MONEY),
        }

    def make_purchase_line(_) -> dict:
        return {
            "compra_id": skewed_id(70, (71, 99)),
            "variante_id": skewed_id(20),
            "cantidad": pick([1, 2, 3], [0, -1, -100_000_000]),
            "costo_unitario_pactado": pick(_MONEY, ["99999999.99", "100000000"]),
            "sucursal_id": skewed_id(4, (None, 99)),
            "fecha_entrega": rng.choice([None, *_DAYS]),
        }

    raw_purchases = make_rows("seq", 150, make_raw_purchase_line)
    tables = {
        "ventas_raw": make_rows("seq", 400, make_pos_line),
        "compras_raw": raw_purchases
        + [{**row, "seq": row["seq"] + 301} for row in raw_purchases[:40]],
        "maestro_productos": make_rows("seq", 90, make_product_master_row),
        "clientes_raw": make_rows("seq", 200, make_raw_customer),
        "geo_respuestas": [make_geo_response() for _ in range(50)] * 2,
        "clientes": make_rows("id", 12, make_customer),
        "productos": make_rows("id", 8, make_product),
        "variantes": make_rows("id", 20, make_variant),
        "ventas_cabecera": make_rows("id", 60, make_sale_header),
        "ventas_detalle": make_rows("id", 600, make_sale_line),
        "stock_movimiento": make_rows("id", 400, make_movement),
        "catalogos": [
            *make_lookup_rows("provincias", ["Norte", "Norte", None]),
            *make_lookup_rows(
                "localidades",
                ["Alta", "Alta", None],
                lambda: {"provincia_id": skewed_id(3)},
            ),
            *make_lookup_rows("categorias", ["Remeras", "Abrigos", "Remeras"]),
            *make_lookup_rows("talles", ["M", "único", None, "M"]),
            *make_lookup_rows(
                "colores", ["Azul", "Índigo", "Azul"], lambda: {"codigo_hex": "#12345"}
            ),
            *make_lookup_rows("sucursales", ["Centro", "Sur", "Centro", None, ""]),
            *make_lookup_rows("empleados", ["Teo"] * 12, make_employee_fields),
            *make_lookup_rows("metodos_pago", ["Efectivo", "Efectivo"]),
            *make_lookup_rows(
                "proveedores", ["Telas", None, "Hilos"], lambda: {"cuit": pick("12")}
            ),
            *make_lookup_rows("promociones", ["Saldos"] * 8, make_promotion_fields),
            *make_lookup_rows(
                "campanias_marketing",
                ["Verano"] * 3,
                lambda: {
                    "presupuesto": rng.choice(["5", "0", None]),
                    **make_date_range(),
                },
            ),
            *make_lookup_rows("otra_lista", [None]),
        ],
        "compras_cabecera": make_rows("id", 70, make_purchase_header),
        "compras_detalle": make_rows("id", 300, make_purchase_line),
    }

    def make_sparse_movement(number: int) -> dict:
        """Build a movement at one of many branches, so some have idle stock and others stockouts."""
        overrides = {"variante_id": 30 + skewed_id(3), "sucursal_id": rng.randrange(40)}
        return {**make_movement(number), **overrides, "id": 400 + number}

    def make_transfer(number: int) -> dict:
        timestamp = f"2025-02-{rng.randint(1, 28):02} {rng.choice(['10:00:00', '10:00:00.000001'])}"
        overrides = {
            "tipo_movimiento_id": rng.choice([5, 6]),
            "fecha_hora": pick([timestamp]),
        }
        return {
            **make_movement(number),
            **overrides,
            "cantidad": "1",
            "variante_id": 40,
            "id": 700 + number,
        }

    tables["stock_movimiento"] += make_rows(
        "id", 300, make_sparse_movement
    ) + make_rows("id", 80, make_transfer)
    return tables
