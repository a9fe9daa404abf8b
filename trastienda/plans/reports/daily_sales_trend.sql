WITH sales AS (
    SELECT sucursal_id AS branch_id, fecha_hora::DATE AS sale_date, total_venta
    FROM ventas_cabecera WHERE fecha_hora IS NOT NULL
), days AS (
    SELECT branch_id, unnest(
        (SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM sales)
    )::DATE AS sale_date
    FROM (SELECT DISTINCT branch_id FROM sales)
), series AS (
    SELECT branch_id, sale_date, count(total_venta) AS tickets,
        coalesce(sum(total_venta), 0) AS revenue
    FROM days LEFT JOIN sales USING (branch_id, sale_date)
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
    (SELECT revenue FROM series WHERE branch_id = s.branch_id AND sale_date = s.sale_date - 364)
        AS revenue_year_ago
FROM series s
WINDOW by_day AS (PARTITION BY branch_id ORDER BY sale_date)
