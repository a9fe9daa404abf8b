WITH sales AS (
    SELECT cliente_id, total_venta, fecha_hora,
        date_trunc('month', min(fecha_hora) OVER (PARTITION BY cliente_id))::DATE AS cohort_month
    FROM ventas_cabecera WHERE fecha_hora IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT cliente_id) AS cohort_size, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(fecha_hora) FROM sales))
    ))::INT AS months_since
    FROM sales GROUP BY cohort_month
)
SELECT c.cohort_month, months_since, cohort_size, count(DISTINCT cliente_id) AS active_customers,
    coalesce(sum(total_venta), 0) AS revenue, active_customers / cohort_size AS retention
FROM cohorts c
LEFT JOIN sales s ON s.cohort_month = c.cohort_month
    AND date_diff('month', s.cohort_month, fecha_hora) = months_since
GROUP BY c.cohort_month, months_since, cohort_size
