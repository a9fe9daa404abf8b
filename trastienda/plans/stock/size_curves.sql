WITH positions AS (
    SELECT variante_id, sum(if(tipo_movimiento_id = 1, cantidad, 0)) AS units,
        greatest(sum(signed_quantity), 0) AS stock
    FROM {{signed_movements}} GROUP BY ALL
), sizes AS (
    SELECT categoria_id AS category_id, talle_id AS size_id, sum(units) AS sold,
        sum(stock) AS on_hand
    FROM positions
    JOIN variantes v ON v.id = variante_id
    JOIN productos p ON p.id = producto_id
    GROUP BY ALL
)
SELECT *, sold::DOUBLE / nullif(sum(sold) OVER category, 0) AS sold_share,
    on_hand::DOUBLE / nullif(sum(on_hand) OVER category, 0) AS on_hand_share
FROM sizes
WINDOW category AS (PARTITION BY category_id)
