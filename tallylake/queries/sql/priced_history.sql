-- uses: discount_offers
SELECT entity, id, updated_at_utc, version_seq, updated_at, customer_id, status, plan_id, currency_code, started_at,
    current_term_start, current_term_end, deleted, coupon_id, total_addon_value, total_plan_value, total_discount_value,
    total_plan_value - total_discount_value AS total_subscription_value,
    coalesce(total_plan_value / months, 0) AS total_mrr,
    coalesce(total_subscription_value / months, 0) AS total_mrr_discount
FROM discount_offers
QUALIFY row_number() OVER (
    PARTITION BY entity, id, updated_at_utc, version_seq ORDER BY coupon_id, total_discount_value DESC) = 1
