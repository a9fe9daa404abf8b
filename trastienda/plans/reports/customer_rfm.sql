WITH habits AS (
    SELECT cliente_id AS customer_id,
        ((SELECT max(fecha_hora)::DATE FROM ventas_cabecera) - max(fecha_hora)::DATE)::INT
            AS recency_days,
        count(*) AS frequency, sum(total_venta) AS spend
    FROM ventas_cabecera WHERE fecha_hora IS NOT NULL GROUP BY cliente_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM habits
