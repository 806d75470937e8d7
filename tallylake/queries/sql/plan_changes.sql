-- uses: priced_history
SELECT entity, currency_code, earlier.plan_id AS from_plan, plan_id AS to_plan, count(*) AS changes,
    count(DISTINCT id) AS subscriptions, sum(earlier.total_mrr) AS mrr_before, sum(total_mrr) AS mrr_after
FROM (
    SELECT *, lag(version) OVER (PARTITION BY entity, id ORDER BY updated_at_utc, version_seq) AS earlier
    FROM priced_history version
)
WHERE earlier.plan_id != plan_id AND earlier.currency_code IS NOT DISTINCT FROM currency_code
GROUP BY ALL
