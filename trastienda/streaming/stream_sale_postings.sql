SELECT h.id AS sale_id, count(m.id) AS postings, coalesce(sum(cantidad), 0) AS posted_units,
    min(m.fecha_hora) AS first_posted_at
FROM ventas_cabecera h
LEFT JOIN stock_movimiento m ON tipo_movimiento_id = 1 AND referencia_id = h.id
    AND m.fecha_hora BETWEEN h.fecha_hora AND h.fecha_hora + INTERVAL 24 HOUR
WHERE h.fecha_hora IS NOT NULL
GROUP BY h.id
