-- uses: json_documents
WITH RECURSIVE judged AS (
    SELECT page.* EXCLUDE (body), try_cast(document.body AS JSON) AS json,
        coalesce(json_type(json, '$.list') = 'ARRAY', false) AS usable
    FROM api_pages page LEFT JOIN json_documents document ON source = 'pages' AND doc_id = page_id
), answers AS (
    SELECT entity, endpoint, run_id, request_offset, json ->> '$.next_offset' AS next_offset,
        json_array_length(json, '$.list') AS entries
    FROM judged WHERE usable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY entity, endpoint, run_id, request_offset)
), walk AS (
    FROM answers WHERE request_offset = ''
    UNION
    SELECT answers.* FROM walk JOIN answers USING (entity, endpoint, run_id)
    WHERE answers.request_offset = walk.next_offset
)
SELECT entity, endpoint, run_id, pages, unusable, coalesce(reached, 0) AS pages_reached,
    coalesce(entries, 0)::BIGINT AS entries_reached, coalesce(ended, false) AS complete
FROM (
    SELECT entity, endpoint, run_id, count(*) AS pages, count(*) FILTER (NOT usable) AS unusable
    FROM judged GROUP BY ALL
)
LEFT JOIN (
    SELECT entity, endpoint, run_id, count(*) AS reached, sum(entries) AS entries, bool_or(next_offset IS NULL) AS ended
    FROM walk GROUP BY ALL
) USING (entity, endpoint, run_id)
