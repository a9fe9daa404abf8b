"""Raw input schemas, using the source systems' column names.

`seq` is a row's position in its input. Order-dependent rules, such as keeping the first value, use
it and never depend on Spark's partitioning. The constraints mirror those of the warehouse, so that
a batch can be validated before it is loaded.
"""

from trastienda.functions.rules import matches, non_negative, one_of, positive
from trastienda.schemas.codes import COLOR_CODE_PATTERN, ORDER_STATUSES
from trastienda.schemas.model import (
    DATE,
    FLAG,
    ID,
    INT,
    MONEY,
    RAW_AMOUNT,
    RAW_COUNT,
    TEXT,
    TIME,
    Field,
    Table,
)

_SEQ = Field("seq", ID, optional=True)

POS_EXPORT = Table(
    "ventas_raw",
    _SEQ,
    Field("ticket_nro", ID, required=True),
    Field("fecha_hora", TEXT),
    Field("dni_cliente", TEXT, required=True),
    Field("sucursal", TEXT, required=True, max_length=100),
    Field("canal", TEXT, optional=True),
    Field("empleado_id", ID, required=True),
    Field("metodo_pago_id", ID, required=True),
    Field("sku_variante", TEXT, required=True, max_length=50),
    Field("cantidad", INT, required=True, rule=positive),
    Field(
        "costo_unitario_historico",
        RAW_AMOUNT,
        required=True,
        stored_as=MONEY,
        rule=non_negative,
    ),
    Field(
        "precio_unitario_cobrado",
        RAW_AMOUNT,
        required=True,
        stored_as=MONEY,
        rule=non_negative,
    ),
    Field("promocion_id", ID, optional=True),
    Field("subtotal", RAW_AMOUNT, required=True, stored_as=MONEY),
    Field("campania_id", ID, optional=True),
)

PURCHASE_EXPORT = Table(
    "compras_raw",
    _SEQ,
    Field("orden_compra_id", ID, required=True, aliases=("orden_compra_nro",)),
    Field("proveedor_id", ID, required=True),
    Field("fecha_pedido", TEXT),
    Field("estado_pedido", TEXT, rule=one_of(*ORDER_STATUSES)),
    Field("sku_variante", TEXT, required=True, max_length=50),
    Field("cantidad", INT, required=True, rule=positive),
    Field(
        "costo_unitario_pactado",
        RAW_AMOUNT,
        required=True,
        stored_as=MONEY,
        rule=non_negative,
    ),
)

PRODUCT_MASTER = Table(
    "maestro_productos",
    _SEQ,
    Field("categoria", TEXT, required=True, max_length=100),
    Field("producto", TEXT, required=True, max_length=150),
    Field("descripcion", TEXT),
    Field("color", TEXT, required=True, max_length=50),
    Field(
        "codigo_hex",
        TEXT,
        max_length=7,
        rule=matches(COLOR_CODE_PATTERN),
        optional=True,
    ),
    Field("talle", TEXT, required=True, max_length=50),
    Field(
        "precio_lista", RAW_AMOUNT, required=True, stored_as=MONEY, rule=non_negative
    ),
    Field("costo_estimado", RAW_AMOUNT, optional=True),
    Field("sku", TEXT, required=True, unique=True, max_length=50),
    Field("stock_minimo", RAW_COUNT, rule=non_negative),
    Field("activo", FLAG),
)

CUSTOMER_SHEET = Table(
    "clientes_raw",
    _SEQ,
    Field("id_cliente", ID, optional=True),
    Field("nombre", TEXT, required=True, max_length=100),
    Field("apellido", TEXT, required=True, max_length=100),
    Field("dni", TEXT, required=True, unique=True, max_length=20),
    Field("email", TEXT, unique=True, max_length=150),
    Field("fecha_nacimiento", DATE),
    Field("direccion", TEXT, optional=True),
    Field("id_localidad", ID, required=True, aliases=("localidad_id",)),
    Field("fecha_alta", DATE, optional=True),
    Field("genero", TEXT),
)

GEO_RESPONSES = Table(
    "geo_respuestas",
    Field("recurso", TEXT, required=True),
    Field("provincia", TEXT),
    Field("recibido", TIME, optional=True),
    Field("cuerpo", TEXT),
)

SELECTED_DOCUMENTS = Table(
    "chosen_documents", Field("kind", TEXT), Field("document_id", ID)
)
SELECTED_ROWS = Table("chosen_rows", Field("table_name", TEXT), Field("row_key", ID))
DELIVERY_DATES = Table(
    "delivery_dates",
    Field("seq", ID, optional=True),
    Field("line_id", ID),
    Field("fecha_entrega", DATE),
)

SHEETS = (POS_EXPORT, PURCHASE_EXPORT, PRODUCT_MASTER, CUSTOMER_SHEET)
RAW_INPUTS = (*SHEETS, GEO_RESPONSES)
