SELECT * FROM (
    SELECT 'ventas_raw' AS table_name, seq, reason FROM {{screened_till_lines}}
    UNION ALL SELECT 'compras_raw', seq, reason FROM {{screened_order_lines}}
    UNION ALL SELECT 'maestro_productos', seq, reason FROM {{screened_master_rows}}
)
WHERE reason IS NOT NULL
