-- uses: snapshot_backfill
WITH seen AS (
    FROM report_months JOIN subscription_log ON loaded_at <= month_end + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY month, entity, id, updated_at_utc, version_seq ORDER BY loaded_at DESC) = 1
), newest AS (
    FROM seen WHERE updated_at < month_end
    QUALIFY row_number() OVER (PARTITION BY month, entity, id ORDER BY updated_at_utc DESC, version_seq DESC) = 1
), addons AS (
    SELECT month, entity, subscription_id AS id, updated_at_utc, version_seq, sum(amount) AS addon_value
    FROM (
        SELECT DISTINCT * EXCLUDE (loaded_at)
        FROM report_months JOIN addon_log ON loaded_at <= month_end + INTERVAL 6 HOUR
    )
    GROUP BY month, entity, subscription_id, updated_at_utc, version_seq
), closed AS (
    SELECT month, entity, id, updated_at_utc, version_seq, status, 12 * rate * (plan_amount + coalesce(addon_value, 0))
        / nullif(billing_period, 0) / if(billing_period_unit = 'month', 1, 12) AS arr_eur
    FROM newest
    LEFT JOIN addons USING (month, entity, id, updated_at_utc, version_seq)
    LEFT JOIN month_end_fx_rates USING (month, currency_code)
    WHERE NOT deleted AND (status = 'future' OR current_term_start <= month_end AND current_term_end >= month)
), pairs AS (
    SELECT month, closed.id IS NULL AS is_added, restated.id IS NULL AS is_removed,
        closed.updated_at_utc != restated.updated_at_utc OR closed.version_seq != restated.version_seq AS is_changed,
        if(closed.status IN ('active', 'non_renewing'), closed.arr_eur, 0) AS arr_then,
        if(restated.status IN ('active', 'non_renewing'), restated.arr_eur, 0) AS arr_now
    FROM closed FULL JOIN snapshot_backfill restated USING (month, entity, id)
)
SELECT month, count(*) FILTER (is_added) AS added, count(*) FILTER (is_removed) AS removed,
    count(*) FILTER (is_changed) AS changed,
    coalesce(sum(arr_then), 0) AS arr_at_close, coalesce(sum(arr_now), 0) AS arr_restated
FROM report_months LEFT JOIN pairs USING (month)
GROUP BY ALL
