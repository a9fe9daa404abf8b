SELECT *, if(tipo_movimiento_id IN (2, 6, 7), cantidad, -cantidad) AS signed_quantity
FROM stock_movimiento
WHERE tipo_movimiento_id BETWEEN 1 AND 7
