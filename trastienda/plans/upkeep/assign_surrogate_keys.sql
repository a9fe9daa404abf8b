SELECT ticket_nro, min(id) AS sale_id, false AS is_new
FROM ventas_cabecera WHERE ticket_nro IS NOT NULL GROUP BY ticket_nro
UNION ALL
SELECT ticket_nro,
    (SELECT coalesce(max(id), 0) FROM ventas_cabecera) + row_number() OVER (ORDER BY ticket_nro),
        true
FROM (SELECT ticket_nro FROM ventas_raw EXCEPT SELECT ticket_nro FROM ventas_cabecera)
WHERE ticket_nro IS NOT NULL
