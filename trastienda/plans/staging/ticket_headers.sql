SELECT ticket_nro,
    first(sold_at ORDER BY seq) AS sold_at,
    first(dni ORDER BY seq) AS dni,
    first(sucursal ORDER BY sucursal IS NULL, seq) AS branch,
    first(canal ORDER BY seq) AS channel,
    first(empleado_id ORDER BY empleado_id IS NULL, seq) AS employee_id,
    first(metodo_pago_id ORDER BY metodo_pago_id IS NULL, seq) AS payment_method_id,
    first(campania_id ORDER BY campania_id IS NULL, seq) AS campaign_id,
    coalesce(sum(round(subtotal, 2)), 0)::DECIMAL(38, 2) AS total,
    count(*) AS line_count
FROM {{screened_till_lines}}
WHERE reason IS NULL
GROUP BY ticket_nro
