-- A turn has 17 characters of markers; escaping adds one for each backslash and each control string.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS lines,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
       length(lines) + (17 - 2) * n_turns
           + len(regexp_extract_all(lines, '\\|\[/?INST\]|</?s>|<\|endoftext\|>')) AS formatted_chars
FROM joined
