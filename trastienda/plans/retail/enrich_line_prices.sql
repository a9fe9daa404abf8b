WITH catalogue AS (
    SELECT * FROM {{screened_master_rows}}
    QUALIFY row_number() OVER (PARTITION BY normal_sku ORDER BY seq) = 1
)
SELECT l.seq, c.seq IS NOT NULL AS in_catalogue,
    round(precio_lista, 2)::DECIMAL(18, 2) AS list_price,
    round(costo_estimado, 2)::DECIMAL(18, 2) AS unit_cost,
    (cantidad * list_price::DECIMAL(28, 2))::DECIMAL(38, 2) AS list_amount
FROM {{screened_till_lines}} l
LEFT JOIN catalogue c USING (normal_sku)
