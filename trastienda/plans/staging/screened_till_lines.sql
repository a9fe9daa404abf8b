-- The till export with its values as read, and the first rule that each line fails.
WITH trimmed AS (
    SELECT *,
        regexp_replace(dni_cliente, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_dni,
        upper(nullif(regexp_replace(sku_variante, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '')) AS normal_sku
    FROM ventas_raw
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fecha_hora,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND fecha_hora NOT LIKE '0000%' THEN try_cast(fecha_hora AS TIMESTAMP) END AS sold_at,
        CASE WHEN regexp_full_match(trimmed_dni, '\d{1,18}(\.0)?')
            THEN try_cast(split_part(trimmed_dni, '.', 1) AS BIGINT)::VARCHAR END AS dni
    FROM trimmed
)
SELECT *,
    CASE
        WHEN ticket_nro IS NULL OR sold_at IS NULL OR dni IS NULL OR normal_sku IS NULL
            THEN 'missing_data'
        WHEN (cantidad > 0) IS NOT TRUE THEN 'quantity'
        WHEN (precio_unitario_cobrado >= 0) IS NOT TRUE THEN 'price'
        WHEN (costo_unitario_historico >= 0) IS NOT TRUE THEN 'cost'
        WHEN (canal IN ('Presencial', 'Web')) IS NOT TRUE THEN 'channel'
    END AS reason
FROM parsed
