WITH doomed AS (
    SELECT id FROM ventas_cabecera WHERE ticket_nro IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_nro ORDER BY id) > 1
)
SELECT coalesce(h.id, l.venta_id) AS sale_id, h.id IS NOT NULL AS has_header, ticket_nro,
    total_venta AS total, count(l.id) AS line_count,
    coalesce(sum(subtotal), 0)::DECIMAL(38, 2) AS line_amount
FROM ventas_cabecera h
FULL JOIN ventas_detalle l ON l.venta_id = h.id
WHERE sale_id NOT IN (FROM doomed)
GROUP BY ALL
