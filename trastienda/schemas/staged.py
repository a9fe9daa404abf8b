"""Staging schemas passed from transforms to loads: cleaned rows that still use business keys.

Amount types are wider than in the warehouse, so that overflowing values are rejected by the load
rather than the transform.
"""

from trastienda.schemas.model import (
    DATE,
    FLAG,
    ID,
    INT,
    STAGED_AMOUNT,
    TEXT,
    TIME,
    TOTAL,
    Field,
    Table,
)

STAGED_TICKETS = Table(
    "sale_headers",
    Field("ticket_nro", ID),
    Field("sold_at", TIME),
    Field("dni", TEXT),
    Field("branch", TEXT),
    Field("channel", TEXT),
    Field("employee_id", ID),
    Field("payment_method_id", ID),
    Field("campaign_id", ID),
    Field("total", TOTAL),
)

STAGED_SALE_LINES = Table(
    "sale_lines",
    Field("seq", ID),
    Field("ticket_nro", ID),
    Field("sku", TEXT),
    Field("quantity", INT),
    Field("unit_price", STAGED_AMOUNT),
    Field("unit_cost", STAGED_AMOUNT),
    Field("subtotal", STAGED_AMOUNT),
    Field("promotion_id", ID),
)

STAGED_ORDERS = Table(
    "purchase_headers",
    Field("order_nro", ID),
    Field("order_date", DATE),
    Field("supplier_id", ID),
    Field("status", TEXT),
    Field("total", TOTAL),
)

STAGED_ORDER_LINES = Table(
    "purchase_lines",
    Field("seq", ID),
    Field("order_nro", ID),
    Field("sku", TEXT),
    Field("quantity", INT),
    Field("unit_cost", STAGED_AMOUNT),
)

STAGED_CUSTOMERS = Table(
    "customers",
    Field("seq", ID),
    Field("first_name", TEXT),
    Field("last_name", TEXT),
    Field("dni", TEXT),
    Field("email", TEXT),
    Field("birth_date", DATE),
    Field("address", TEXT),
    Field("locality_id", ID),
    Field("signup_date", DATE),
    Field("gender", TEXT),
    Field("signup_omitted", FLAG),
)

STAGED_PRODUCTS = Table(
    "products",
    Field("category_id", ID),
    Field("name", TEXT),
    Field("description", TEXT),
    Field("list_price", STAGED_AMOUNT),
    Field("active", FLAG),
)

STAGED_VARIANTS = Table(
    "variants",
    Field("sku", TEXT),
    Field("category", TEXT),
    Field("product", TEXT),
    Field("size_id", ID),
    Field("color_id", ID),
    Field("min_stock", INT),
)
