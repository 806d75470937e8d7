-- uses: page_records
SELECT entity, endpoint, load_date, id, updated_at, resource_version, deleted
FROM page_records
WHERE endpoint = 'subscriptions'
    OR endpoint = 'customers' AND updated_at > 1639526400
    OR endpoint = 'invoices' AND updated_at > default_cursor
