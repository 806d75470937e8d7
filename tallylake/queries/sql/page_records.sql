-- The records in usable API pages.
-- uses: json_objects
SELECT page_id, page.entity, endpoint, fetched_at::DATE AS load_date, path, f,
    f['id'].text AS id, f['updated_at'].epoch AS updated_at, f['resource_version'].whole AS resource_version,
    f['deleted'].flag AS deleted, epoch(fetched_at::DATE - 1)::BIGINT AS default_cursor
FROM api_pages page
JOIN json_objects ON source = 'pages' AND doc_id = page_id
WHERE endpoint IN ('subscriptions', 'customers', 'invoices')
    AND regexp_extract(path, '^\$\.list\[\d+\]\.(\w+)$', 1) || 's' = endpoint
