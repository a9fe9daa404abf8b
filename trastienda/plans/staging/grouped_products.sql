-- The product master's groups. DuckDB's mean is a double, so it is worked out in whole numbers.
WITH trimmed AS (
    SELECT *,
        regexp_replace(categoria, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category,
        regexp_replace(producto, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
        regexp_replace(descripcion, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS description
    FROM maestro_productos
), grouped AS (
    SELECT category, name, first(description ORDER BY description IS NULL, seq) AS description,
        sum((precio_lista::DECIMAL(28, 4) * 10000)::HUGEINT) AS summed,
        nullif(count(precio_lista), 0) AS priced, bool_or(activo) AS active
    FROM trimmed
    WHERE category <> '' AND name <> ''
    GROUP BY category, name
)
SELECT (SELECT max(id) FROM catalogos WHERE tabla = 'categorias' AND nombre = category)
    AS category_id,
    name, description,
    ((sign(summed) * ((abs(summed) + 50 * priced) // (100 * priced)))::DECIMAL(30, 0) * 0.01)
        ::DECIMAL(18, 2) AS list_price,
    active, category
FROM grouped
