WITH normal AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER by_merit = 1 AS kept, sha256(squeezed) AS text_sha256
FROM normal
WINDOW by_merit AS (PARTITION BY squeezed ORDER BY chars DESC, doc_id NULLS LAST)
