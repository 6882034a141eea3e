WITH RECURSIVE spelled AS (
    SELECT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM document_words
    WHERE len(words) > 0
), shingled AS (
    SELECT DISTINCT doc_id,
        translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM spelled
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), linked AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached (doc_id, here) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN linked USING (here)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(here) AS component_id, doc_id = min(here) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
