-- uses: latest_addons, latest_coupons, latest_billing_address, latest_fx_rates
SELECT 'latest_subscriptions' AS table_name, count(*) AS row_count, count(DISTINCT (entity, id)) AS key_count,
    max(updated_at_utc) AS newest
FROM latest_subscriptions
UNION ALL SELECT 'latest_customers', count(*), count(DISTINCT (entity, id)), max(updated_at_utc)
FROM latest_customers
UNION ALL SELECT 'latest_addons', count(*), count(DISTINCT (entity, subscription_id)), max(updated_at_utc)
FROM latest_addons
UNION ALL SELECT 'latest_coupons', count(*), count(DISTINCT (entity, subscription_id)), max(updated_at_utc)
FROM latest_coupons
UNION ALL SELECT 'latest_billing_address', count(*), count(DISTINCT (entity, customer_id)), max(updated_at_utc)
FROM latest_billing_address
UNION ALL SELECT 'latest_fx_rates', count(*), count(DISTINCT currency_code), max(date)::TIMESTAMP
FROM latest_fx_rates
