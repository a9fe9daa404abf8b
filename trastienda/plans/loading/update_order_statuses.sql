WITH reports AS (
    SELECT DISTINCT (SELECT min(id) FROM compras_cabecera WHERE orden_compra_nro = order_nro) AS id,
        status AS reported
    FROM {{purchase_lines}}
), orders AS (
    SELECT id AS order_id,
        CASE
            WHEN estado_pedido = 'Pendiente' AND reported = 'Recibido' THEN 'received'
            WHEN estado_pedido = 'Pendiente' AND reported = 'Cancelado' THEN 'cancelled'
            WHEN reported IS NULL OR reported = estado_pedido THEN 'unchanged'
            ELSE 'conflict'
        END AS outcome,
        if(outcome IN ('received', 'cancelled'), reported, estado_pedido) AS status
    FROM compras_cabecera LEFT JOIN reports USING (id)
), branches AS (
    SELECT id FROM catalogos WHERE tabla = 'sucursales'
), posted AS (
    SELECT order_id, id AS line_id, variante_id AS variant_id,
        coalesce(sucursal_id, (SELECT min(id) FROM branches)) AS branch_id,
        try_cast(cantidad AS DECIMAL(10, 2)) AS quantity,
        try_cast(costo_unitario_pactado AS DECIMAL(10, 2)) AS unit_cost,
        coalesce(fecha_entrega, DATE '2026-01-01')::TIMESTAMP AS moved_at
    FROM compras_detalle JOIN orders ON order_id = compra_id
    WHERE outcome = 'received' AND variante_id IN (SELECT id FROM variantes)
        AND (sucursal_id IS NULL OR sucursal_id IN (FROM branches))
        AND abs(cantidad) < 100000000 AND abs(costo_unitario_pactado) < 100000000
)
SELECT * FROM orders LEFT JOIN posted USING (order_id)
