-- uses: live_rows
SELECT month, entity, coupon_id, count(*) AS subscriptions, count(*) FILTER (has_lapsed) AS lapsed,
    coalesce(sum(gross), 0) AS arr_eur, coalesce(sum(gross - net), 0) AS discount_cost_eur
FROM (
    SELECT month, entity, coupon_id, arr_eur AS gross, arr_discount_eur AS net, EXISTS (
        FROM coupon_log coupon
        WHERE coupon.entity = live.entity AND coupon.subscription_id = live.id AND coupon.id = live.coupon_id
            AND coupon.updated_at_utc = live.updated_at_utc AND coupon.version_seq = live.version_seq
            AND apply_till < month + INTERVAL 1 MONTH
    ) AS has_lapsed
    FROM live_rows live
    WHERE coupon_id IS NOT NULL
)
GROUP BY ALL
