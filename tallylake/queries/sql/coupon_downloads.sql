-- The pages that the walk through each complete download of coupons visits, with the time when that download ended.
-- uses: json_documents
WITH RECURSIVE answers AS (
    SELECT page.* EXCLUDE (body), try_cast(document.body AS JSON) ->> '$.next_offset' AS next_offset
    FROM coupon_pages page JOIN json_documents document ON source = 'coupons' AND doc_id = page_id
    WHERE endpoint = 'coupons' AND json_type(try_cast(document.body AS JSON), '$.list') = 'ARRAY'
    QUALIFY page_id = max(page_id) OVER (PARTITION BY page.entity, run_id, request_offset)
), walk AS (
    FROM answers WHERE request_offset = ''
    UNION
    SELECT answers.* FROM walk JOIN answers USING (entity, run_id) WHERE answers.request_offset = walk.next_offset
)
SELECT entity, run_id, page_id, max(fetched_at) OVER download AS catalog_at
FROM walk
WINDOW download AS (PARTITION BY entity, run_id)
QUALIFY bool_or(next_offset IS NULL) OVER download
