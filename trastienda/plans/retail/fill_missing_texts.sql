SELECT *, count(*) OVER (PARTITION BY table_name, proposal) > 1 AS shared
FROM (
    SELECT 'clientes' AS table_name, id,
        lower(apellido || '.' || nombre || '@correo.example') AS proposal
    FROM clientes WHERE email IS NULL
    UNION ALL
    SELECT 'productos', id, nombre || ', temporada 2025' FROM productos WHERE descripcion IS NULL
)
