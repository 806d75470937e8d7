SELECT table_name, entity, count(*) AS rows_before, count(DISTINCT content) AS rows_after
FROM (
    SELECT * EXCLUDE (loaded_at)
    FROM (
        SELECT 'subscription_log' AS table_name, * FROM subscription_log
        UNION ALL BY NAME SELECT 'addon_log' AS table_name, * FROM addon_log
        UNION ALL BY NAME SELECT 'coupon_log' AS table_name, * FROM coupon_log
        UNION ALL BY NAME SELECT 'customer_log' AS table_name, * FROM customer_log
        UNION ALL BY NAME SELECT 'address_log' AS table_name, * FROM address_log
    )
) content
GROUP BY ALL
