SELECT status, count(DISTINCT order_nro) AS order_count,
    (row_number() OVER (ORDER BY count(DISTINCT order_nro) DESC, status))::INT AS place
FROM {{purchase_lines}}
GROUP BY status
