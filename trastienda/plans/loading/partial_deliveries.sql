-- Without the new ids, which need only be unique and above the stored ones.
WITH branches AS (
    SELECT id FROM catalogos WHERE tabla = 'sucursales'
), lines AS (
    SELECT *,
        CASE
            WHEN fecha_entrega <= DATE '2025-07-01' THEN DATE '2025-07-01'
            WHEN fecha_entrega <= DATE '2026-01-01' THEN DATE '2026-01-01'
        END AS received_on
    FROM compras_detalle
    WHERE compra_id IN (SELECT id FROM {{first_bookings}} WHERE estado_pedido = 'Pendiente')
), posted AS (
    SELECT id, variante_id AS variant_id,
        coalesce(sucursal_id, (SELECT min(id) FROM branches)) AS branch_id,
        try_cast(cantidad AS DECIMAL(10, 2)) AS quantity,
        try_cast(costo_unitario_pactado AS DECIMAL(10, 2)) AS unit_cost,
        fecha_entrega::TIMESTAMP AS moved_at
    FROM lines
    WHERE received_on IS NOT NULL AND variante_id IN (SELECT id FROM variantes)
        AND (sucursal_id IS NULL OR sucursal_id IN (FROM branches))
        AND abs(cantidad) < 100000000 AND abs(costo_unitario_pactado) < 100000000
)
SELECT id AS line_id, compra_id AS order_id,
    if(bool_and(received_on IS NOT NULL) OVER (PARTITION BY compra_id), 'Recibido', 'Pendiente')
        AS status,
    received_on,
    CASE
        WHEN received_on IS NULL THEN 'awaited' WHEN moved_at IS NULL THEN 'rejected' ELSE 'posted'
    END AS outcome,
    variant_id, branch_id, quantity, unit_cost, moved_at
FROM lines LEFT JOIN posted USING (id)
