WITH monthly AS (
    SELECT supplier_id, date_trunc('month', order_date)::DATE AS month_start,
        count(*) AS order_count,
        sum(if(status = 'Recibido', total, 0)) AS received,
        sum(if(status = 'Pendiente', total, 0)) AS pending,
        sum(if(status = 'Cancelado', total, 0)) AS cancelled
    FROM (SELECT DISTINCT order_nro, order_date, supplier_id, status, total FROM {{purchase_lines}})
    GROUP BY ALL
)
SELECT supplier_id, month_start,
    (SELECT nombre FROM catalogos WHERE tabla = 'proveedores' AND id = supplier_id) AS supplier,
    order_count, received, pending, cancelled,
    received::DOUBLE / nullif(sum(received) OVER (PARTITION BY month_start), 0) AS received_share
FROM monthly
