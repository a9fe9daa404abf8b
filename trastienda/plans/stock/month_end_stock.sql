WITH dated AS (
    SELECT *, date_trunc('month', fecha_hora)::DATE AS month_start
    FROM {{signed_movements}} WHERE fecha_hora IS NOT NULL
), months AS (
    SELECT variante_id, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM dated), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM dated GROUP BY variante_id
), flows AS (
    SELECT variante_id AS variant_id, month_start,
        sum(if(tipo_movimiento_id IN (2, 6, 7), cantidad, 0)) AS units_in,
        sum(if(tipo_movimiento_id IN (1, 3, 4, 5), cantidad, 0)) AS units_out
    FROM months LEFT JOIN dated USING (variante_id, month_start)
    GROUP BY ALL
)
SELECT *, sum(units_in - units_out) OVER (PARTITION BY variant_id ORDER BY month_start)
    AS closing_stock
FROM flows
