-- The documents that have thirteen words of a test item in a row, ignoring case and punctuation.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), runs AS (
    SELECT doc_id,
        unnest([array_to_string(words[place:place + 12], ' ') FOR place IN range(1, len(words) - 11)]) AS run
    FROM worded
)
SELECT DISTINCT doc_id
FROM runs
WHERE doc_id IS NOT NULL AND run IN (SELECT run FROM runs WHERE doc_id IS NULL)
