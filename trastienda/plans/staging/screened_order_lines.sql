-- The purchase export with its values as read, and the first rule that each line fails.
WITH parsed AS (
    SELECT *,
        upper(nullif(regexp_replace(sku_variante, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '')) AS normal_sku,
        CASE WHEN regexp_full_match(fecha_pedido,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND fecha_pedido NOT LIKE '0000%'
            THEN try_cast(fecha_pedido AS TIMESTAMP)::DATE END AS line_date
    FROM compras_raw
)
SELECT *,
    CASE
        WHEN orden_compra_id IS NULL OR proveedor_id IS NULL OR line_date IS NULL
            OR normal_sku IS NULL THEN 'missing_data'
        WHEN (cantidad > 0) IS NOT TRUE THEN 'quantity'
        WHEN (costo_unitario_pactado >= 0) IS NOT TRUE THEN 'cost'
        WHEN (estado_pedido IN ('Pendiente', 'Recibido', 'Cancelado')) IS NOT TRUE THEN 'status'
    END AS reason
FROM parsed
