-- uses: land_changes
SELECT entity, endpoint, stored.last_updated AS previous, greatest(stored.last_updated, newest) AS last_updated,
    coalesce(landed, 0) AS records
FROM download_cursors stored
FULL JOIN (SELECT entity, endpoint, max(updated_at) AS newest, count(*) AS landed FROM land_changes GROUP BY ALL)
    USING (entity, endpoint)
