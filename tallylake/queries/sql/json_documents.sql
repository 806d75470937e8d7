-- Every saved text that is a JSON object. DuckDB also accepts NaN and trailing commas, which JSON does not.
SELECT source, doc_id, entity, body
FROM (
    SELECT 'subscriptions' AS source, line_id AS doc_id, entity, line AS body FROM subscription_lines
    UNION ALL SELECT 'customers', line_id, entity, line FROM customer_lines
    UNION ALL SELECT 'pages', page_id, entity, body FROM api_pages
    UNION ALL SELECT 'coupons', page_id, entity, body FROM coupon_pages
    UNION ALL SELECT 'rates', payload_id, NULL, body FROM fx_payloads
)
WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), 'NaN|Infinity|,\s*[\]}]')
