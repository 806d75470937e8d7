SELECT entity, id, * EXCLUDE (entity, id, loaded_at)
FROM customer_log
WINDOW same_id AS (PARTITION BY entity, id)
QUALIFY row_number() OVER (same_id ORDER BY updated_at_utc DESC, version_seq DESC, loaded_at DESC) = 1
    AND bool_or(deleted) OVER same_id IS NOT TRUE
