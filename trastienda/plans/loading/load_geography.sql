WITH listed AS (
    SELECT recurso, provincia, unnest(CASE
        WHEN NOT json_valid(cuerpo) THEN NULL
        WHEN recurso = 'provincias' THEN json_extract(cuerpo, '$.provincias[*].nombre')
        WHEN recurso = 'localidades' THEN json_extract(cuerpo, '$.localidades[*].nombre')
    END) AS cell
    FROM geo_respuestas
), offered AS (
    SELECT DISTINCT recurso, provincia, cell ->> '$' AS nombre FROM listed
    WHERE json_type(cell) = 'VARCHAR' AND length(cell ->> '$') BETWEEN 1 AND 100
), old_provinces AS (
    SELECT id, nombre FROM catalogos WHERE tabla = 'provincias'
), provinces AS (
    SELECT nombre, id AS stored_id, id FROM old_provinces
    UNION ALL
    SELECT nombre, NULL,
        (SELECT coalesce(max(id), 0) FROM old_provinces) + row_number() OVER (ORDER BY nombre)
    FROM (SELECT nombre FROM offered WHERE recurso = 'provincias' EXCEPT SELECT nombre
        FROM old_provinces)
), old_localities AS (
    SELECT id, provincia_id, nombre FROM catalogos WHERE tabla = 'localidades'
), localities AS (
    SELECT provincia_id, nombre, id AS stored_id, id FROM old_localities
    UNION ALL
    SELECT *, NULL, (SELECT coalesce(max(id), 0) FROM old_localities)
        + row_number() OVER (ORDER BY provincia_id, nombre)
    FROM (
        SELECT max(p.id) AS provincia_id, o.nombre
        FROM offered o JOIN provinces p ON p.nombre = o.provincia
        WHERE recurso = 'localidades'
        GROUP BY o.provincia, o.nombre
        EXCEPT SELECT provincia_id, nombre FROM old_localities
    )
)
SELECT 'province' AS kind, nombre AS name, NULL::VARCHAR AS province, stored_id, id FROM provinces
UNION ALL
SELECT 'locality', l.nombre, p.nombre, l.stored_id, l.id
FROM localities l LEFT JOIN provinces p ON p.id = l.provincia_id
