-- What each document loses in lines that ten documents or more have.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (
        SELECT place, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM split
    )
), judged AS (
    SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS is_common FROM keyed GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_common), ''))
        AS kept_sha256
FROM keyed JOIN judged USING (key)
GROUP BY place, doc_id
