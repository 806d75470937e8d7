SELECT 'orphan_addon' AS check_name, count(*) AS rows_checked,
    count(*) FILTER ((entity, subscription_id, updated_at_utc, version_seq)
        NOT IN (SELECT (entity, id, updated_at_utc, version_seq) FROM subscription_log)) AS rows_failed
FROM addon_log
UNION ALL
SELECT 'orphan_coupon', count(*), count(*) FILTER ((entity, subscription_id, updated_at_utc, version_seq)
    NOT IN (SELECT (entity, id, updated_at_utc, version_seq) FROM subscription_log))
FROM coupon_log
UNION ALL
SELECT 'orphan_address', count(*), count(*) FILTER ((entity, customer_id, updated_at_utc, version_seq)
    NOT IN (SELECT (entity, id, updated_at_utc, version_seq) FROM customer_log))
FROM address_log
UNION ALL
SELECT 'unknown_coupon', count(*), count(*) FILTER ((entity, id) NOT IN (SELECT (entity, id) FROM coupon_catalog))
FROM coupon_log
UNION ALL
SELECT 'unknown_customer', count(*), count(*) FILTER (
    NOT EXISTS (FROM customer_log known WHERE known.entity = subscription_log.entity AND known.id = customer_id))
FROM subscription_log
UNION ALL
SELECT 'missing_amount', count(*), count(*) - count(plan_amount) FROM subscription_log
UNION ALL
SELECT 'odd_period', count(*),
    count(*) FILTER (coalesce(billing_period, 0) < 1 OR coalesce(billing_period_unit, '') NOT IN ('month', 'year'))
FROM subscription_log
UNION ALL
SELECT 'bad_term', count(*),
    count(*) FILTER (status IN ('active', 'non_renewing') AND coalesce(current_term_end < current_term_start, true))
FROM subscription_log
