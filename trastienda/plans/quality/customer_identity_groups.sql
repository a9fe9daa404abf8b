WITH RECURSIVE uses AS (
    SELECT DISTINCT dni,
        lower(nullif(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''))
        AS email
    FROM (SELECT dni, email FROM clientes UNION ALL SELECT dni, email FROM {{transform_customers}})
    WHERE dni IS NOT NULL
), linking AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY email) <= 10
), links AS (
    SELECT DISTINCT a.dni AS one, b.dni AS other FROM linking a JOIN linking b USING (email)
), reach(dni, reached) AS (
    SELECT dni, dni FROM uses
    UNION
    SELECT dni, other FROM reach JOIN links ON one = reached
)
SELECT dni, min(reached) AS group_dni, count(*) AS group_size FROM reach GROUP BY dni
