WITH owned AS (
    SELECT 'subscription_log' AS table_name, 'subscription' AS kind, entity, id FROM subscription_log
    UNION ALL SELECT 'addon_log', 'subscription', entity, subscription_id FROM addon_log
    UNION ALL SELECT 'coupon_log', 'subscription', entity, subscription_id FROM coupon_log
    UNION ALL SELECT 'customer_log', 'customer', entity, id FROM customer_log
    UNION ALL SELECT 'address_log', 'customer', entity, customer_id FROM address_log
), tombstones AS (
    SELECT 'subscription' AS kind, entity, id, deleted FROM subscription_log WHERE deleted
    UNION SELECT 'customer', entity, id, deleted FROM customer_log WHERE deleted
)
SELECT table_name, entity, count(*) - count(deleted) AS rows_kept, count(deleted) AS rows_removed,
    count(DISTINCT id) FILTER (deleted) AS ids_removed
FROM owned LEFT JOIN tombstones USING (kind, entity, id)
GROUP BY ALL
