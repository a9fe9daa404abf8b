SELECT sucursal_id AS branch_id, date_trunc('month', fecha_hora)::DATE AS month_start,
    sum(if(tipo_movimiento_id = 1, cantidad, 0)) AS sold,
    sum(if(tipo_movimiento_id = 3, cantidad, 0)) AS broken,
    sum(if(tipo_movimiento_id = 4, cantidad, 0)) AS expired,
    sum(if(tipo_movimiento_id = 7, cantidad, 0)) AS returned,
    sum(if(tipo_movimiento_id IN (3, 4), cantidad::DECIMAL(20, 2) * coalesce(costo_unitario, 0), 0))
        AS shrink_cost,
    (broken + expired)::DOUBLE / nullif(sold, 0) AS shrink_rate,
    returned::DOUBLE / nullif(sold, 0) AS return_rate
FROM stock_movimiento
WHERE tipo_movimiento_id IN (1, 3, 4, 7) AND fecha_hora IS NOT NULL
GROUP BY branch_id, month_start
