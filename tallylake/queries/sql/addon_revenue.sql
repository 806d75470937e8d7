-- uses: live_rows
WITH june AS (
    SELECT entity, id, updated_at_utc, version_seq, rate, count(*) OVER (PARTITION BY entity) AS of_site
    FROM live_rows WHERE month = '2021-06-01'
)
SELECT entity, addon_id, count(DISTINCT id) AS subscriptions, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT id) / any_value(of_site) AS attach_rate,
    coalesce(sum(12 * rate * amount / nullif(billing_period, 0) / if(billing_period_unit = 'month', 1, 12))
        FILTER (plan_amount IS NOT NULL), 0) AS arr_eur
FROM june
JOIN subscription_versions USING (entity, id, updated_at_utc, version_seq)
JOIN addon_lines USING (entity, id, updated_at_utc, version_seq)
GROUP BY ALL
