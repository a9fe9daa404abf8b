WITH cells AS (
    SELECT ticket_nro, seq,
        unnest(['fecha_hora', 'dni_cliente', 'sucursal', 'canal', 'empleado_id', 'metodo_pago_id',
            'campania_id']) AS column_name,
        unnest([sold_at::VARCHAR, dni, sucursal, canal, empleado_id::VARCHAR,
            metodo_pago_id::VARCHAR, campania_id::VARCHAR]) AS cell
    FROM {{screened_till_lines}}
    WHERE reason IS NULL
), compared AS (
    SELECT *, first_value(cell) OVER (PARTITION BY ticket_nro, column_name ORDER BY seq) AS kept
    FROM cells
    WHERE cell IS NOT NULL
)
SELECT ticket_nro, column_name, count(DISTINCT cell) AS distinct_values, min(seq) AS kept_seq,
    count(*) FILTER (cell <> kept) AS overruled_lines
FROM compared
GROUP BY ticket_nro, column_name
HAVING distinct_values > 1
