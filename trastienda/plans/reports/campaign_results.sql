WITH headers AS (
    SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_hora NULLS LAST, id) AS nth
    FROM ventas_cabecera
)
SELECT c.id AS campaign_id, count(h.id) AS tickets, count(DISTINCT cliente_id) AS buyers,
    count(*) FILTER (nth = 1) AS new_buyers, coalesce(sum(total_venta), 0) AS revenue,
    revenue::DOUBLE / nullif(presupuesto, 0) AS revenue_per_budget
FROM catalogos c
LEFT JOIN headers h ON campania_id = c.id
WHERE tabla = 'campanias_marketing'
GROUP BY c.id, presupuesto
