WITH lines AS (
    SELECT l.*, fecha_hora::DATE AS sale_day
    FROM ventas_detalle l JOIN ventas_cabecera h ON h.id = venta_id AND fecha_hora IS NOT NULL
), results AS (
    SELECT p.id AS promotion_id, count(l.id) AS line_count,
        coalesce(sum(cantidad), 0)::BIGINT AS units, coalesce(sum(subtotal), 0) AS revenue,
        coalesce(sum(subtotal - cantidad * costo_unitario_historico::DECIMAL(20, 2)), 0) AS margin,
        count(l.id) FILTER ((sale_day BETWEEN fecha_inicio AND fecha_fin) IS NOT TRUE)
            AS lines_outside,
        (SELECT count(*) FROM lines WHERE sale_day BETWEEN fecha_inicio AND fecha_fin)
            AS period_lines
    FROM catalogos p
    LEFT JOIN lines l ON promocion_id = p.id
    WHERE tabla = 'promociones'
    GROUP BY p.id, fecha_inicio, fecha_fin
)
SELECT *, (line_count - lines_outside) / nullif(period_lines, 0) AS uptake FROM results
