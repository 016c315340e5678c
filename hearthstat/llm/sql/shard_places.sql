-- Each document's place among eight shards, from one running sum. Equal texts that fit a shard count as one row.
WITH laid_out AS (
    SELECT doc_id, sha256(coalesce(text, '')) AS digest, strlen(coalesce(text, '')) + 1 AS size,
           sum(size) OVER (ORDER BY digest, doc_id) - size AS start, sum(size) OVER () AS total
    FROM documents
), placed AS (
    SELECT *, if(8 * sum(size) OVER copies <= total, 2 * min(start) OVER copies + sum(size) OVER copies, 2 * start + size)
              * 8 // (2 * total) AS shard
    FROM laid_out
    WINDOW copies AS (PARTITION BY digest)
)
SELECT doc_id, size, shard::INT AS shard, row_number() OVER (PARTITION BY shard ORDER BY start) - 1 AS slot
FROM placed
