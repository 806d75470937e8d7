-- Every landed line with its verdict and its top-level fields.
-- uses: json_objects
SELECT endpoint, line_id, lines.entity, f,
    CASE WHEN path IS NULL THEN 'malformed'
        WHEN lines.entity NOT IN (SELECT entity FROM billing_sites JOIN pg_timezone_names() ON name = timezone)
            THEN 'unknown_site'
        WHEN coalesce(f['id'].text, '') = '' THEN 'missing_id'
        WHEN f['updated_at'].epoch IS NULL THEN 'bad_updated_at'
        ELSE 'accepted' END AS verdict
FROM (
    SELECT 'subscriptions' AS endpoint, line_id, entity FROM subscription_lines
    UNION ALL SELECT 'customers', line_id, entity FROM customer_lines
) lines
LEFT JOIN (FROM json_objects WHERE path = '$') ON source = endpoint AND doc_id = line_id
