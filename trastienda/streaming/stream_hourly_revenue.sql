SELECT date_trunc('hour', sold_at) AS hour_start, sucursal AS branch, canal AS channel,
    count(*) AS line_count, sum(cantidad)::BIGINT AS units,
    coalesce(sum(round(subtotal, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM {{screened_till_lines}}
WHERE reason IS NULL
GROUP BY ALL
