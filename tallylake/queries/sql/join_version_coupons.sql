-- uses: discount_offers
SELECT entity, id, updated_at_utc, version_seq, coupon_id,
    coupon_id = min(coupon_id) OVER (PARTITION BY entity, id, updated_at_utc, version_seq) AS is_applied,
    currency_code, total_plan_value, max(total_discount_value) AS total_discount_value
FROM discount_offers
WHERE coupon_id IS NOT NULL
GROUP BY entity, id, updated_at_utc, version_seq, coupon_id, currency_code, total_plan_value
