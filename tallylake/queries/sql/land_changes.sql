-- uses: page_records
SELECT entity, endpoint, load_date, id, updated_at, resource_version, deleted
FROM page_records LEFT JOIN download_cursors USING (entity, endpoint)
WHERE updated_at > coalesce(last_updated, default_cursor)
