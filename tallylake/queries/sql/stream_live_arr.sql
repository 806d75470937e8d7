-- uses: latest_subscriptions_eur
SELECT entity, plan_id, count(*) AS subscriptions, count(*) - count(rate) AS unrated,
    coalesce(sum(arr_eur), 0) AS arr_eur, coalesce(sum(arr_discount_eur), 0) AS arr_discount_eur
FROM latest_subscriptions_eur
WHERE status IN ('active', 'non_renewing')
GROUP BY ALL
