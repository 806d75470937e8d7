-- uses: json_documents
WITH payloads AS (
    SELECT doc_id, try_cast(body AS JSON) AS payload, payload ->> '$.date' AS day
    FROM json_documents WHERE source = 'rates'
)
SELECT doc_id AS payload_id, quote.key AS currency_code, try_cast(day AS DATE) AS date, payload ->> '$.base' AS base,
    try_cast(quote.value AS DOUBLE) AS rate
FROM payloads, json_each(payload, '$.rates') quote
WHERE json_type(payload, '$.base') = 'VARCHAR' AND json_type(payload, '$.rates') = 'OBJECT'
    AND strftime(try_cast(day AS DATE), '%Y-%m-%d') = day AND quote.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
