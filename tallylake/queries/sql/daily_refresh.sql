-- uses: accepted_lines, land_changes
WITH versions AS (
    SELECT 'subscriptions' AS endpoint, entity, id, updated_at_utc, version_seq, deleted FROM subscription_log
    UNION ALL SELECT 'customers', entity, id, updated_at_utc, version_seq, deleted FROM customer_log
    UNION ALL SELECT endpoint, entity, id, updated_at_utc, version_seq, f['deleted'].flag FROM accepted_lines
    UNION ALL
    SELECT endpoint, entity, id, make_timestamp(updated_at * 1000000), coalesce(resource_version, 0), deleted
    FROM land_changes JOIN billing_sites USING (entity) JOIN pg_timezone_names() ON name = timezone
    WHERE id != '' AND endpoint != 'invoices'
)
SELECT endpoint[:-2] AS kind, entity, id, updated_at_utc, version_seq
FROM versions
WINDOW same_id AS (PARTITION BY endpoint, entity, id)
QUALIFY row_number() OVER (same_id ORDER BY updated_at_utc DESC, version_seq DESC) = 1
    AND bool_or(deleted) OVER same_id IS NOT TRUE
