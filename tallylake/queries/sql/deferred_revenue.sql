-- Every term is spread day by day.
-- uses: priced_history, latest_subscriptions
WITH terms AS (
    SELECT *, current_term_start::DATE AS first_day, current_term_end::DATE - current_term_start::DATE AS days
    FROM priced_history SEMI JOIN latest_subscriptions USING (entity, id)
    WHERE status IN ('active', 'non_renewing')
    QUALIFY row_number() OVER (
        PARTITION BY entity, id, current_term_start ORDER BY updated_at_utc DESC, version_seq DESC) = 1
), term_months AS (
    SELECT date_trunc('month', first_day + day::INTEGER)::DATE AS month, entity, id, current_term_start, currency_code,
        total_subscription_value AS value, days, count(*) AS own_days, min(day) AS from_day, max(day) + 1 AS to_day
    FROM (SELECT *, unnest(range(days)) AS day FROM terms)
    GROUP BY ALL
)
SELECT month, entity, currency_code, count(*) AS terms, sum(if(from_day = 0, value, 0)) AS booked,
    sum(value * own_days / days) AS earned, sum(value * (days - to_day) / days) AS deferred
FROM term_months
GROUP BY ALL
