WITH orders AS {{first_bookings}}, quotients AS (
    SELECT proveedor_id AS supplier_id, (costo_unitario_pactado * 100)::BIGINT AS cents,
        cents / lag(cents) OVER (PARTITION BY proveedor_id, variante_id ORDER BY fecha_pedido, l.id)
            AS quotient
    FROM compras_detalle l JOIN orders ON orders.id = compra_id
    WHERE costo_unitario_pactado > 0 AND fecha_pedido IS NOT NULL
        AND estado_pedido IS DISTINCT FROM 'Cancelado'
), costs AS (
    SELECT supplier_id, list_sort(list(quotient))[(count(*) + 1) // 2] AS cost_ratio
    FROM quotients WHERE quotient IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT proveedor_id AS supplier_id, count(*) AS order_count,
        count(*) FILTER (estado_pedido = 'Cancelado') / count(*) AS cancel_rate
    FROM orders GROUP BY ALL
), scored AS (
    SELECT supplier_id, order_count, mean_days AS lead_days, cancel_rate, cost_ratio,
        if(mean_days IS NULL, NULL,
            5 - 5 * (rank() OVER (ORDER BY mean_days) - 1) // count(mean_days) OVER ())::INT
            AS lead_score,
        (5 - 5 * (rank() OVER (ORDER BY cancel_rate) - 1) // count(*) OVER ())::INT AS cancel_score,
        if(cost_ratio IS NULL, NULL,
            5 - 5 * (rank() OVER (ORDER BY cost_ratio) - 1) // count(cost_ratio) OVER ())::INT
            AS cost_score
    FROM rates
    LEFT JOIN {{supplier_lead_times}} USING (supplier_id)
    LEFT JOIN costs USING (supplier_id)
)
SELECT *, floor(list_avg([lead_score, cancel_score, cost_score]) + 0.5)::INT AS grade FROM scored
