-- Each document's five-word shingles, and the lowest id that links of similarity 0.8 lead to.
WITH RECURSIVE split AS (
    SELECT row_number() OVER () AS place, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT place, doc_id, len(shingles) AS size, shingles
    FROM (
        SELECT place, doc_id, list_distinct(list_transform(
            list_zip(words, words[2:], words[3:], words[4:], words[5:])
                [:greatest(len(words) - 4, 1)],
            lambda five: concat_ws(' ', five[1], five[2], five[3], five[4], five[5])
        )) AS shingles
        FROM split
    )
), members AS (
    SELECT place, doc_id, size, unnest(shingles) AS shingle FROM sets WHERE doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.place, one.doc_id, one.size, other.place, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON node = a
)
SELECT doc_id, size AS n_shingles, component_id
FROM sets
LEFT JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
