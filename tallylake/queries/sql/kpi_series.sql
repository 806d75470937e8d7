-- uses: snapshot_backfill
SELECT month, entity, count(*) AS subscriptions,
    coalesce(sum(arr_eur) FILTER (live), 0) AS arr_excl_discount,
    coalesce(sum(arr_discount_eur) FILTER (live), 0) AS arr_incl_discount,
    coalesce(sum(mrr_eur) FILTER (live), 0) AS mrr_excl_discount,
    coalesce(sum(mrr_discount_eur) FILTER (live), 0) AS mrr_incl_discount,
    coalesce(sum(arr_eur) FILTER (customer_churn AND status = 'cancelled'), 0) AS churned,
    coalesce(sum(arr_eur) FILTER (customer_new), 0) AS new_clients,
    coalesce(sum(arr_eur) FILTER (subscription_new AND NOT customer_new), 0) AS cross_sell
FROM (SELECT *, status IN ('active', 'non_renewing') AS live FROM snapshot_backfill)
GROUP BY ALL
