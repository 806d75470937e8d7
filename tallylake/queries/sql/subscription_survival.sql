-- uses: latest_subscriptions
WITH lives AS (
    SELECT plan_id, coalesce(status = 'cancelled' AND cancelled_at < '2021-10-01', false) AS is_over,
        (if(is_over, cancelled_at::DATE, DATE '2021-10-01') - started_at::DATE)::INTEGER AS days
    FROM latest_subscriptions
    WHERE started_at < '2021-10-01' AND days >= 0
), steps AS (
    SELECT plan_id, days, sum(count(*)) OVER (PARTITION BY plan_id ORDER BY days DESC)::BIGINT AS at_risk,
        count(*) FILTER (is_over) AS ended, count(*) FILTER (NOT is_over) AS censored
    FROM lives GROUP BY plan_id, days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival FROM steps
