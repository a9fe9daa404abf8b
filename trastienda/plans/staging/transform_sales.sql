SELECT l.seq, h.* EXCLUDE (line_count), l.sku_variante AS sku, l.cantidad AS quantity,
    round(l.precio_unitario_cobrado, 2)::DECIMAL(18, 2) AS unit_price,
    round(l.costo_unitario_historico, 2)::DECIMAL(18, 2) AS unit_cost,
    round(l.subtotal, 2)::DECIMAL(18, 2) AS subtotal,
    l.promocion_id AS promotion_id
FROM {{screened_till_lines}} l
JOIN {{ticket_headers}} h ON h.ticket_nro = l.ticket_nro
WHERE l.reason IS NULL
