-- uses: latest_subscriptions
SELECT entity, id, customer_id, plan_id, status, started_at,
    rank() OVER (PARTITION BY entity, customer_id ORDER BY started_at DESC) - 1 AS later_subscriptions
FROM latest_subscriptions
WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
QUALIFY started_at = min(started_at) OVER (PARTITION BY entity, customer_id)
