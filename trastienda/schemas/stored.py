"""Schemas for the twenty warehouse tables. Loads and checks enforce constraints; Parquet can't."""

from pyspark.sql.types import ShortType

from trastienda.functions.rules import (
    matches,
    non_negative,
    not_before,
    one_of,
    positive,
)
from trastienda.schemas import codes
from trastienda.schemas.model import (
    DATE,
    FLAG,
    ID,
    INT,
    LEDGER_AMOUNT,
    MONEY,
    TEXT,
    TIME,
    LoadTimeDefault,
    Field,
    Table,
)


def _table(name: str, *fields: Field, **attributes: str) -> Table:
    return Table(
        name, Field("id", ID, required=True, unique=True), *fields, **attributes
    )


def _name_field(max_length: int, *aliases: str, unique: bool = False) -> Field:
    return Field(
        "nombre",
        TEXT,
        required=True,
        unique=unique,
        max_length=max_length,
        aliases=aliases,
    )


def _link(name: str, parent: Table, required: bool = True) -> Field:
    return Field(name, ID, required=required, parent=parent.name)


def _header_foreign_key(name: str, header_table: Table) -> Field:
    return Field(name, ID, required=True, parent=header_table.name, cascades=True)


# Lineage: the sequence number of the raw source row. Null for rows migrated from a legacy system.
_SOURCE_SEQ = Field("seq_origen", ID)

PROVINCES = _table("provincias", _name_field(100, unique=True))
LOCALITIES = _table("localidades", _name_field(100), _link("provincia_id", PROVINCES))
CATEGORIES = _table("categorias", _name_field(100, unique=True))
SIZES = _table("talles", _name_field(50, "descripcion"))
PAYMENT_METHODS = _table("metodos_pago", _name_field(50, unique=True))

COLORS = _table(
    "colores",
    _name_field(50, "descripcion"),
    Field("codigo_hex", TEXT, max_length=7, rule=matches(codes.COLOR_CODE_PATTERN)),
)

BRANCHES = _table(
    "sucursales",
    _name_field(100),
    Field("direccion", TEXT, max_length=255),
    _link("localidad_id", LOCALITIES),
)

EMPLOYEES = _table(
    "empleados",
    _name_field(100),
    Field("apellido", TEXT, required=True, max_length=100),
    _link("sucursal_id", BRANCHES),
    Field("cargo", TEXT, max_length=50),
    Field("fecha_ingreso", DATE, default=LoadTimeDefault.TODAY),
)

SUPPLIERS = _table(
    "proveedores",
    _name_field(150, "razon_social"),
    Field("cuit", TEXT, required=True, unique=True, max_length=20),
    Field("email", TEXT, max_length=150),
    _link("localidad_id", LOCALITIES),
)

PROMOTIONS = _table(
    "promociones",
    _name_field(100),
    Field("descripcion", TEXT),
    Field("tipo_descuento", TEXT, max_length=50, rule=one_of(*codes.DISCOUNT_KINDS)),
    Field("valor_descuento", MONEY, required=True),
    Field("fecha_inicio", DATE, required=True),
    Field("fecha_fin", DATE, required=True, rule=not_before("fecha_inicio")),
)

CAMPAIGNS = _table(
    "campanias_marketing",
    _name_field(100),
    Field("fecha_inicio", DATE, required=True),
    Field("fecha_fin", DATE, required=True),
    Field("presupuesto", MONEY, default=0),
)

CUSTOMERS = _table(
    "clientes",
    _name_field(100),
    Field("apellido", TEXT, required=True, max_length=100),
    Field("dni", TEXT, required=True, unique=True, max_length=20),
    Field("email", TEXT, unique=True, max_length=150),
    Field("fecha_nacimiento", DATE),
    Field("genero", TEXT, max_length=20, rule=one_of(*codes.GENDERS.values())),
    _link("localidad_id", LOCALITIES),
    Field("fecha_alta", TIME, default=LoadTimeDefault.NOW),
    bucketed_by="dni",
)

PRODUCTS = _table(
    "productos",
    _link("categoria_id", CATEGORIES),
    _name_field(150, unique=True),
    Field("descripcion", TEXT),
    Field("precio_lista", MONEY, required=True, rule=non_negative),
    Field("activo", FLAG),
    bucketed_by="nombre",
)

VARIANTS = _table(
    "variantes",
    _link("producto_id", PRODUCTS),
    _link("talle_id", SIZES),
    _link("color_id", COLORS),
    Field("sku", TEXT, required=True, unique=True, max_length=50),
    Field("stock_minimo", INT, rule=non_negative, default=0),
    bucketed_by="sku",
)

SALE_HEADERS = _table(
    "ventas_cabecera",
    Field("ticket_nro", ID, unique=True),
    Field("fecha_hora", TIME, default=LoadTimeDefault.NOW),
    _link("cliente_id", CUSTOMERS),
    _link("sucursal_id", BRANCHES),
    _link("empleado_id", EMPLOYEES),
    _link("metodo_pago_id", PAYMENT_METHODS),
    _link("campania_id", CAMPAIGNS, required=False),
    Field("canal_venta", TEXT),
    Field("total_venta", MONEY, required=True, rule=non_negative, default=0),
    dated_by="fecha_hora",
)

SALE_LINES = _table(
    "ventas_detalle",
    _header_foreign_key("venta_id", SALE_HEADERS),
    _link("variante_id", VARIANTS),
    Field("cantidad", INT, required=True, rule=positive),
    Field("precio_unitario_cobrado", MONEY, required=True, rule=non_negative),
    Field("costo_unitario_historico", MONEY, required=True, rule=non_negative),
    Field("subtotal", MONEY, required=True),
    _link("promocion_id", PROMOTIONS, required=False),
    _SOURCE_SEQ,
    dated_by="fecha_hora",
)

# All purchase orders: migrated from a legacy system, loaded from exports, or placed here.
PURCHASE_HEADERS = _table(
    "ordenes_compra_cabecera",
    Field("orden_compra_nro", ID, unique=True),
    _link("proveedor_id", SUPPLIERS),
    Field("fecha_pedido", DATE, default=LoadTimeDefault.TODAY),
    Field(
        "estado_pedido",
        TEXT,
        max_length=50,
        rule=one_of(*codes.ORDER_STATUSES),
        default=codes.PENDING,
    ),
    Field("total_compra", MONEY, default=0),
    dated_by="fecha_pedido",
    snapshot_name="compras_cabecera",
)

PURCHASE_LINES = _table(
    "ordenes_compra_detalle",
    _header_foreign_key("compra_id", PURCHASE_HEADERS),
    _link("variante_id", VARIANTS),
    Field("cantidad", INT, required=True, rule=positive),
    Field("costo_unitario_pactado", MONEY, required=True, rule=non_negative),
    _link("sucursal_id", BRANCHES, required=False),
    Field("fecha_entrega", DATE),
    _SOURCE_SEQ,
    dated_by="fecha_pedido",
    snapshot_name="compras_detalle",
)

# Stored in addition to the twenty warehouse tables. Tracks each received purchase line with its
# stock movement or rejection reason. A line recorded here is never posted again.
RECEIPTS = Table(
    "recepciones",
    Field("linea_id", ID, required=True, unique=True),
    Field("compra_id", ID, required=True),
    Field("fecha_recepcion", DATE, default=LoadTimeDefault.TODAY),
    Field("movimiento_id", ID),
    Field("motivo_rechazo", TEXT),
    dated_by="fecha_recepcion",
)

MOVEMENT_TYPES = _table(
    "tipo_movimiento",
    Field("descripcion", TEXT, required=True, max_length=100),
    Field("signo", ShortType(), required=True),
)

STOCK_MOVEMENTS = _table(
    "stock_movimiento",
    _link("variante_id", VARIANTS),
    _link("sucursal_id", BRANCHES),
    Field("tipo_movimiento_id", INT, required=True, parent=MOVEMENT_TYPES.name),
    Field("cantidad", LEDGER_AMOUNT, required=True),
    Field("costo_unitario", LEDGER_AMOUNT),
    Field("fecha_hora", TIME, default=LoadTimeDefault.NOW),
    Field("referencia_id", ID),
    Field("observaciones", TEXT),
    dated_by="fecha_hora",
)

# Manually maintained reference data.
LOOKUP_TABLES = (
    PROVINCES,
    LOCALITIES,
    CATEGORIES,
    SIZES,
    COLORS,
    BRANCHES,
    EMPLOYEES,
    PAYMENT_METHODS,
    SUPPLIERS,
    PROMOTIONS,
    CAMPAIGNS,
)

# Snapshots union all lookup tables into one table, with `tabla` as the discriminator column.
COMBINED_LOOKUPS = Table(
    "catalogos",
    *dict.fromkeys(
        Field(field.name, field.type)
        for table in LOOKUP_TABLES
        for field in table.fields
    ),
    Field("tabla", TEXT),
)

WAREHOUSE_TABLES = {
    table.name: table
    for table in (
        *LOOKUP_TABLES,
        CUSTOMERS,
        PRODUCTS,
        VARIANTS,
        SALE_HEADERS,
        SALE_LINES,
        PURCHASE_HEADERS,
        PURCHASE_LINES,
        MOVEMENT_TYPES,
        STOCK_MOVEMENTS,
    )
}

PURCHASE_TABLES = (PURCHASE_HEADERS, PURCHASE_LINES, RECEIPTS)
STORED_TABLES = WAREHOUSE_TABLES | {RECEIPTS.name: RECEIPTS}
FACT_TABLES = tuple(table for table in STORED_TABLES.values() if table.dated_by)
