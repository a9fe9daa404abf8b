WITH daily AS (
    SELECT variante_id AS variant_id, sucursal_id AS branch_id, fecha_hora::DATE AS moved_on,
        sum(signed_quantity) AS change
    FROM {{signed_movements}} WHERE fecha_hora IS NOT NULL GROUP BY ALL
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY variant_id, branch_id ORDER BY moved_on) AS balance
    FROM daily
), outlook AS (
    SELECT *, min(if(balance > 0, moved_on, NULL))
        OVER (PARTITION BY variant_id, branch_id ORDER BY moved_on DESC) AS restocked_date
    FROM balances
)
SELECT variant_id, branch_id, min(moved_on) AS start_date, restocked_date,
    (restocked_date - min(moved_on))::INT AS days_out, min(balance) AS lowest_balance
FROM outlook
WHERE balance <= 0
GROUP BY variant_id, branch_id, restocked_date
