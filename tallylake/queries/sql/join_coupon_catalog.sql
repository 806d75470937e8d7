-- uses: nested_objects
WITH terms AS (
    SELECT DISTINCT coupon.*, list_transform([created_at, updated_at, valid_till, archived_at], lambda epoch:
        timezone(zones.name, to_timestamp(if(epoch BETWEEN -9223372036 AND 9223372036, epoch, NULL)))) AS times
    FROM coupon_catalog coupon
    JOIN billing_sites site USING (entity)
    JOIN pg_timezone_names() zones ON zones.name = site.timezone
)
SELECT line_id, applied.entity, parent_id AS subscription_id, applied.updated_at, updated_at_utc, version_seq, position,
    f['coupon_id'].text AS id, f['apply_till'].wall AS apply_till, name AS coupon_name, invoice_name, status,
    discount_type, discount_percentage, discount_amount, currency_code, duration_type, apply_on, apply_discount_on,
    plan_constraint, addon_constraint, to_json(plan_ids)::VARCHAR AS plan_ids, to_json(addon_ids)::VARCHAR AS addon_ids,
    times[1] AS coupon_created_at, times[2] AS coupon_updated_at, times[3] AS valid_till, times[4] AS archived_at
FROM nested_objects applied
LEFT JOIN terms ON terms.entity = applied.entity AND terms.id = f['coupon_id'].text
WHERE place = 'subscriptions.coupons[]'
