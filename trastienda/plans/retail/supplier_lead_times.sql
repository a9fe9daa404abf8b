WITH orders AS (
    SELECT * FROM compras_cabecera
    QUALIFY orden_compra_nro IS NULL OR id = min(id) OVER (PARTITION BY orden_compra_nro)
), suppliers AS (
    SELECT proveedor_id AS supplier_id,
        count(*) FILTER (fecha_entrega >= fecha_pedido) AS delivered_lines,
        count(*) FILTER (fecha_entrega < fecha_pedido) AS misdated_lines,
        count(*) FILTER (fecha_entrega IS NULL AND estado_pedido = 'Pendiente') AS awaited_lines,
        list_sort(list((fecha_entrega - fecha_pedido)::INT) FILTER (fecha_entrega >= fecha_pedido))
            AS leads
    FROM compras_detalle JOIN orders ON orders.id = compra_id
    WHERE fecha_pedido IS NOT NULL AND estado_pedido IS DISTINCT FROM 'Cancelado'
    GROUP BY ALL
)
SELECT * EXCLUDE (leads), list_avg(leads) AS mean_days,
    leads[(delivered_lines + 1) // 2] AS median_days,
    leads[(9 * delivered_lines + 9) // 10] AS p90_days, list_max(leads) AS max_days
FROM suppliers
