-- Each document's token counts and add-one unigram score. DuckDB has no CRC-32, so that is worked out bit by bit.
WITH RECURSIVE crc(doc_id, step, state) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(state, if(step % 8 = 0, ascii((doc_id::VARCHAR)[step // 8 + 1]), 0)) AS fed FROM crc)
    WHERE step < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(state, 4294967295) % 7 = 2 AS held_out,
        unnest(regexp_extract_all(folded, '[^\x20\x09-\x0D]+') || ['end of text']) AS token
    FROM (
        SELECT doc_id,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents
    ) JOIN crc USING (doc_id)
    WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
    (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
GROUP BY doc_id, held_out, train_tokens
