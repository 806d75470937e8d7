-- Each version with each of its active coupon rows, if any, and the discount that this row would give.
-- uses: subscription_versions, addon_lines
WITH gross AS (
    SELECT version.*, coalesce(addons, 0)::BIGINT AS total_addon_value,
        coalesce(plan_amount + total_addon_value, 0) AS total_plan_value,
        nullif(billing_period::BIGINT, 0) * if(billing_period_unit = 'month', 1, 12) AS months
    FROM subscription_versions version
    LEFT JOIN (SELECT entity, id, updated_at_utc, version_seq, sum(amount) AS addons FROM addon_lines GROUP BY ALL)
        USING (entity, id, updated_at_utc, version_seq)
)
SELECT gross.*, coupon.id AS coupon_id,
    CASE WHEN discount_type = 'fixed_amount' THEN discount_amount
        WHEN discount_type = 'percentage' AND apply_on = 'invoice_amount'
            THEN total_plan_value * (discount_percentage / 100)
        WHEN discount_type = 'percentage' AND apply_on = 'each_specified_item'
            THEN plan_amount * (discount_percentage / 100) END AS offered,
    if(offered IS NULL OR isnan(offered), 0, offered) AS total_discount_value
FROM gross
LEFT JOIN coupon_log coupon ON coupon.status = 'active' AND coupon.entity = gross.entity
    AND coupon.subscription_id = gross.id AND coupon.updated_at_utc = gross.updated_at_utc
    AND coupon.version_seq = gross.version_seq
