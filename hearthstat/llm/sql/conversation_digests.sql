-- Each conversation's turns and loss text as digests, and the length of its formatted text.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), gathered AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS plain,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss,
        sum(length('<|turn|>' || role || '<|text|>' || text || '</s>')
            + 4 * len(regexp_extract_all(text, '</?s>|\[/?INST\]|<\|(turn|text|endoftext)\|>'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(plain) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    CAST(chars AS BIGINT) AS formatted_chars
FROM gathered
