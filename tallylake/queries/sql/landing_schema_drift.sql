-- uses: json_documents
SELECT source AS endpoint, member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS lines, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM json_documents
JOIN (
    SELECT 'subscriptions' AS source, line_id AS doc_id, landed_at FROM subscription_lines
    UNION ALL SELECT 'customers', line_id, landed_at FROM customer_lines
) USING (source, doc_id), json_each(try_cast(body AS JSON)) member
GROUP BY ALL
