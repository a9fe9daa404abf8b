SELECT seq, nombre AS first_name, apellido AS last_name,
    CASE WHEN regexp_full_match(trimmed_dni, '\d{1,18}(\.0)?')
        THEN try_cast(split_part(trimmed_dni, '.', 1) AS BIGINT)::VARCHAR END AS dni,
    email, fecha_nacimiento AS birth_date, direccion AS address, id_localidad AS locality_id,
    fecha_alta AS signup_date,
    CASE genero WHEN 'F' THEN 'Femenino' WHEN 'M' THEN 'Masculino' WHEN 'X' THEN 'otro' END
        AS gender
FROM (SELECT *, regexp_replace(dni, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_dni
    FROM clientes_raw)
