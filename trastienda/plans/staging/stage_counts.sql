SELECT table_name, count(seq) AS rows_in,
    count(seq) FILTER (reason = 'missing_data') AS missing_data,
    count(seq) FILTER (reason <> 'missing_data') AS rule_failures,
    count(seq) FILTER (reason IS NULL) AS lines_out,
    count(DISTINCT document) FILTER (reason IS NULL) AS headers_out
FROM (VALUES ('ventas_raw'), ('compras_raw')) inputs(table_name)
LEFT JOIN (
    SELECT 'ventas_raw' AS table_name, seq, ticket_nro AS document, reason
    FROM {{screened_till_lines}}
    UNION ALL SELECT 'compras_raw', seq, orden_compra_id, reason FROM {{screened_order_lines}}
) USING (table_name)
GROUP BY table_name
