-- uses: document_words
WITH RECURSIVE starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place
    FROM document_words
    WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT
        doc_id,
        translate(
            array_to_string(words[place:place + 2], ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS shingle
    FROM starts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
