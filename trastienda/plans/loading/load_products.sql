WITH batch AS (
    SELECT *, (SELECT max(id) FROM productos WHERE nombre = name) AS target
    FROM {{accepted_products}}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY category DESC) = 1
)
SELECT coalesce(b.name, nombre) AS name,
    coalesce(b.category_id, categoria_id) AS category_id,
    if(b.name IS NULL, descripcion, b.description) AS description,
    coalesce(b.list_price, precio_lista)::DECIMAL(12, 2) AS list_price,
    if(b.name IS NULL, activo, b.active) AS active,
    CASE WHEN p.id IS NULL THEN 'inserted' WHEN b.name IS NULL THEN 'untouched' ELSE 'updated' END
        AS outcome,
    p.id AS stored_id,
    coalesce(p.id, coalesce(max(p.id) OVER (), 0)
        + row_number() OVER (PARTITION BY p.id ORDER BY b.name)) AS id
FROM productos p
FULL JOIN batch b ON b.target = p.id
