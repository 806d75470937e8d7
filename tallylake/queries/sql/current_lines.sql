-- The accepted lines that hold the newest version, logged or landed, of an id that was never deleted.
-- uses: accepted_lines
SELECT endpoint, line_id
FROM (
    SELECT endpoint, line_id, entity, id, updated_at_utc, version_seq, f['deleted'].flag AS deleted FROM accepted_lines
    UNION ALL SELECT 'subscriptions', NULL, entity, id, updated_at_utc, version_seq, deleted FROM subscription_log
    UNION ALL SELECT 'customers', NULL, entity, id, updated_at_utc, version_seq, deleted FROM customer_log
)
WINDOW same_id AS (PARTITION BY endpoint, entity, id)
QUALIFY rank() OVER (same_id ORDER BY updated_at_utc DESC, version_seq DESC) = 1
    AND bool_or(deleted) OVER same_id IS NOT TRUE AND line_id IS NOT NULL
