WITH aged AS (
    SELECT *, max(fecha_hora) OVER ()::DATE - fecha_hora::DATE AS age FROM {{signed_movements}}
), shelves AS (
    SELECT variante_id, sucursal_id, sum(signed_quantity) AS stock, max(age) >= 180 AS is_old,
        sum(cantidad) FILTER (tipo_movimiento_id = 1 AND age < 180) AS sold
    FROM aged
    GROUP BY ALL
), sides AS (
    SELECT *, true AS is_offer, floor(stock)::BIGINT AS units FROM shelves
    WHERE is_old AND sold IS NULL
    UNION ALL
    SELECT *, false, ceil(sold)::BIGINT FROM shelves WHERE stock <= 0
), single_units AS (
    SELECT *,
        row_number() OVER (PARTITION BY variante_id, is_offer ORDER BY units DESC, sucursal_id)
            AS nth
    FROM (SELECT *, unnest(range(units)) FROM sides WHERE units > 0)
)
SELECT variante_id AS variant_id, offer.sucursal_id AS from_branch_id,
    need.sucursal_id AS to_branch_id, count(*) AS quantity, offer.units AS offered,
    need.units AS needed
FROM single_units offer JOIN single_units need USING (variante_id, nth)
WHERE offer.is_offer AND NOT need.is_offer
GROUP BY ALL
