WITH built AS (
    SELECT *, upper(left(producto, 3)) || '-' || upper(left(color, 3)) || '-' || talle AS built_sku
    FROM maestro_productos
)
SELECT seq, built_sku, claimants
FROM built
LEFT JOIN (
    SELECT built_sku, count(DISTINCT (producto, color, talle)) AS claimants FROM built GROUP BY ALL
) USING (built_sku)
