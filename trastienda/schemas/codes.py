"""Constants and codes shared by the source systems and the warehouse."""

CHANNELS = ("Presencial", "Web")

PENDING = "Pendiente"
RECEIVED = "Recibido"
CANCELLED = "Cancelado"
ORDER_STATUSES = (PENDING, RECEIVED, CANCELLED)

PERCENTAGE = "Porcentaje"
DISCOUNT_KINDS = (PERCENTAGE, "Monto Fijo")

# Maps the customer sheet's gender codes to the values stored in the warehouse.
GENDERS = {"F": "Femenino", "M": "Masculino", "X": "otro"}

# The only role that is not customer-facing.
SUPERVISOR = "Supervisor"

COLOR_CODE_PATTERN = "#[A-Fa-f0-9]{6}"

SALE, PURCHASE, BREAKAGE, EXPIRY, TRANSFER_OUT, TRANSFER_IN, CUSTOMER_RETURN = range(
    1, 8
)

# Stock movement types: code, stored description and the sign of their effect on stock.
MOVEMENT_KINDS = (
    (SALE, "Venta", -1),
    (PURCHASE, "Compra", 1),
    (BREAKAGE, "Ajuste por rotura (Merma)", -1),
    (EXPIRY, "Vencimiento (Merma)", -1),
    (TRANSFER_OUT, "Transferencia - Salida", -1),
    (TRANSFER_IN, "Transferencia - Entrada", 1),
    (CUSTOMER_RETURN, "Devolución de cliente", 1),
)
