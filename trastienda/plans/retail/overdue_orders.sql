WITH lines AS (
    SELECT *, coalesce(fecha_entrega <= DATE '2026-01-01', false) AS is_delivered
    FROM compras_detalle JOIN {{first_bookings}} orders ON orders.id = compra_id
    WHERE estado_pedido IS DISTINCT FROM 'Cancelado'
), suppliers AS (
    SELECT proveedor_id,
        list_sort(list((fecha_entrega - fecha_pedido)::INT))[(9 * count(*) + 9) // 10] AS usual_days
    FROM lines WHERE is_delivered AND fecha_entrega >= fecha_pedido
    GROUP BY ALL
)
SELECT compra_id AS order_id, proveedor_id AS supplier_id,
    (DATE '2026-01-01' - fecha_pedido)::INT AS days_open,
    count(*) FILTER (is_delivered) AS delivered_lines,
    count(*) FILTER (NOT is_delivered) AS awaited_lines,
    sum(cantidad * costo_unitario_pactado::DECIMAL(28, 2)) FILTER (NOT is_delivered)
        AS awaited_value,
    usual_days
FROM lines JOIN suppliers USING (proveedor_id)
WHERE estado_pedido = 'Pendiente' AND days_open > usual_days
GROUP BY ALL
HAVING awaited_lines > 0
