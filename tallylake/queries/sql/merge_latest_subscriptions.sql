-- uses: latest_subscriptions, normalize_subscriptions
WITH merged AS (
    FROM (FROM latest_subscriptions UNION ALL BY NAME FROM normalize_subscriptions)
    ANTI JOIN (
        SELECT entity, id FROM subscription_log WHERE deleted
        UNION SELECT entity, id FROM normalize_subscriptions WHERE deleted
    ) USING (entity, id)
    QUALIFY row_number() OVER (
        PARTITION BY entity, id ORDER BY updated_at_utc DESC, version_seq DESC, line_id NULLS FIRST) = 1
)
SELECT entity, id,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN merged.id IS NULL THEN 'deleted'
        WHEN line_id IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS change,
    updated_at_utc, version_seq, customer_id, status, plan_id, plan_amount
FROM merged FULL JOIN (SELECT entity, id FROM latest_subscriptions) stored USING (entity, id)
