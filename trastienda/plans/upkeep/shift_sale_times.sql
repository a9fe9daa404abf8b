SELECT id AS sale_id, fecha_hora + INTERVAL 1 DAY - INTERVAL 180 MINUTE AS shifted_at,
    shifted_at::DATE AS shifted_date, month(shifted_at) <> month(fecha_hora) AS changes_month
FROM ventas_cabecera
