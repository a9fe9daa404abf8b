WITH batch AS (
    SELECT dni, count(*) AS accepted_rows, first(a ORDER BY seq) AS earliest,
        first(a ORDER BY seq DESC) AS latest
    FROM {{accepted_customers}} a
    GROUP BY dni
)
SELECT coalesce(c.dni, b.dni) AS dni,
    if(c.id IS NULL, earliest.first_name, nombre) AS first_name,
    if(c.id IS NULL, earliest.last_name, apellido) AS last_name,
    if(b.dni IS NULL, c.email, latest.email) AS email,
    if(c.id IS NULL, earliest.birth_date, fecha_nacimiento) AS birth_date,
    if(c.id IS NULL, earliest.gender, genero) AS gender,
    if(b.dni IS NULL, localidad_id, latest.locality_id) AS locality_id,
    if(c.id IS NULL, earliest.signup_date::TIMESTAMP, fecha_alta) AS signup_at,
    CASE WHEN c.id IS NULL THEN 'inserted' WHEN b.dni IS NULL THEN 'untouched' ELSE 'updated' END
        AS outcome,
    c.id AS stored_id,
    coalesce(c.id, coalesce(max(c.id) OVER (), 0)
        + row_number() OVER (PARTITION BY c.id ORDER BY b.dni)) AS id,
    coalesce(accepted_rows, 0) AS accepted_rows
FROM clientes c
FULL JOIN batch b ON b.dni = c.dni
