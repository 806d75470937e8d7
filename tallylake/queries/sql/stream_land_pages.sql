-- uses: page_records
SELECT DISTINCT entity, endpoint, id, updated_at, coalesce(resource_version, 0) AS version_seq
FROM page_records
WHERE id != '' AND updated_at IS NOT NULL
