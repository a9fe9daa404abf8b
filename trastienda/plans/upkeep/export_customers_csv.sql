SELECT id, row_number() OVER (ORDER BY c.apellido, c.nombre, fecha_nacimiento NULLS LAST, id)
    AS line_no,
    nullif(apellido, '') AS apellido, nullif(nombre, '') AS nombre, nullif(dni, '') AS dni,
    nullif(email, '') AS email, fecha_nacimiento, nullif(genero, '') AS genero, localidad_id,
    fecha_alta
FROM clientes c
