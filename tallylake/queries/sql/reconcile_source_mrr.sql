-- uses: latest_subscriptions, priced_history
SELECT entity, id, latest.currency_code, mrr AS source_mrr, total_addon_value, total_mrr,
    CASE WHEN mrr IS NULL THEN 'no_source_figure'
        WHEN plan_amount IS NULL THEN 'no_plan_amount'
        WHEN coalesce(billing_period, 0) < 1 OR coalesce(billing_period_unit, '') NOT IN ('month', 'year')
            THEN 'odd_period'
        WHEN total_addon_value != 0 THEN 'has_addons'
        ELSE 'unexplained' END AS reason
FROM latest_subscriptions latest JOIN priced_history USING (entity, id, updated_at_utc, version_seq)
WHERE latest.status IN ('active', 'non_renewing') AND coalesce(abs(mrr - total_mrr) > 1, true)
