-- uses: priced_history
SELECT entity, id, updated_at_utc, version_seq, currency_code, coupon_id, total_addon_value, total_plan_value,
    total_discount_value, total_subscription_value, total_mrr, total_mrr_discount
FROM priced_history
