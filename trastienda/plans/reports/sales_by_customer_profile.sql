WITH sales AS (
    SELECT cliente_id, total_venta, p.nombre AS province_name, genero,
        year(fecha_hora) - year(fecha_nacimiento)
            - (strftime(fecha_hora, '%m-%d') < strftime(fecha_nacimiento, '%m-%d'))::INT AS age
    FROM ventas_cabecera
    LEFT JOIN clientes c ON c.id = cliente_id
    LEFT JOIN catalogos l ON l.tabla = 'localidades' AND l.id = c.localidad_id
    LEFT JOIN catalogos p ON p.tabla = 'provincias' AND p.id = l.provincia_id
)
SELECT coalesce(province_name, 'unknown') AS province, coalesce(genero, 'unknown') AS gender,
    CASE WHEN age < 18 THEN 'under 18' WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44'
        WHEN age < 60 THEN '45-59' WHEN age >= 60 THEN '60+' ELSE 'unknown' END AS age_band,
    count(*) AS tickets, count(DISTINCT cliente_id) AS buyers, sum(total_venta) AS revenue
FROM sales
GROUP BY ALL
