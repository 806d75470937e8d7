-- uses: latest_subscriptions
SELECT DISTINCT entity, subscription_id, updated_at_utc, version_seq, id, apply_till, coupon_name, status,
    discount_type, apply_on, discount_percentage, discount_amount, currency_code, duration_type
FROM coupon_log
SEMI JOIN (SELECT entity, id AS subscription_id, updated_at_utc, version_seq FROM latest_subscriptions)
    USING (entity, subscription_id, updated_at_utc, version_seq)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY entity, subscription_id, id)
