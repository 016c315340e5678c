SELECT doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(bare) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
WINDOW best_first AS (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
