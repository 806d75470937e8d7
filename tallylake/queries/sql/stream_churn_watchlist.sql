-- uses: latest_subscriptions
SELECT entity, customer_id, count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'non_renewing') AS non_renewing, max(updated_at_utc) AS last_change_utc
FROM latest_subscriptions
ANTI JOIN (SELECT entity, customer_id FROM latest_subscriptions WHERE status IN ('active', 'future'))
    USING (entity, customer_id)
WHERE status IN ('cancelled', 'non_renewing') AND customer_id IS NOT NULL
GROUP BY ALL
