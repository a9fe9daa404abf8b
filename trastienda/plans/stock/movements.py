"""Normalize ledger movements for the stock reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.schemas.codes import MOVEMENT_KINDS

_INFLOWS = [code for code, _, sign in MOVEMENT_KINDS if sign > 0]
_OUTFLOWS = [code for code, _, sign in MOVEMENT_KINDS if sign < 0]


def with_signed_quantity(ledger: DataFrame) -> DataFrame:
    """Filter to known movement types and add `signed_quantity`, which is negated for outflows.

    Quantities are used as recorded, including negative, fractional and duplicate entries.
    """
    kind = F.col("tipo_movimiento_id")
    known_movements = ledger.filter(kind.isin(_INFLOWS + _OUTFLOWS))
    return known_movements.withColumn("is_inflow", kind.isin(_INFLOWS)).selectExpr(
        "id AS movement_id",
        "variante_id AS variant_id",
        "sucursal_id AS branch_id",
        "tipo_movimiento_id AS kind",
        "fecha_hora AS moved_at",
        "costo_unitario AS unit_cost",
        "cantidad AS quantity",
        "is_inflow",
        "IF(is_inflow, cantidad, -cantidad) AS signed_quantity",
    )
