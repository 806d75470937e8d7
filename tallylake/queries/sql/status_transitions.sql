-- uses: subscription_versions
WITH states AS (
    SELECT *, CASE WHEN deleted THEN 'deleted' WHEN status IS NULL THEN 'unknown' ELSE status END AS to_state,
        lag(to_state) OVER (PARTITION BY entity, id ORDER BY updated_at_utc, version_seq) AS from_state
    FROM subscription_versions
)
SELECT date_trunc('month', updated_at)::DATE AS month, entity, from_state, to_state, count(*) AS transitions,
    count(DISTINCT id) AS subscriptions
FROM states
WHERE from_state IS NULL OR from_state != to_state
GROUP BY ALL
