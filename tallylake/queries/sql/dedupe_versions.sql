SELECT *, count(*) OVER same_time AS copies
FROM (
    SELECT 'subscription_log' AS table_name, entity, id, updated_at_utc, version_seq, loaded_at FROM subscription_log
    UNION ALL SELECT 'customer_log', entity, id, updated_at_utc, version_seq, loaded_at FROM customer_log
    UNION ALL SELECT 'address_log', entity, customer_id, updated_at_utc, version_seq, loaded_at FROM address_log
)
WINDOW same_time AS (PARTITION BY table_name, entity, id, updated_at_utc)
QUALIFY row_number() OVER (same_time ORDER BY version_seq DESC, loaded_at) = 1
