-- uses: monthly_snapshot
WITH revalued AS (
    SELECT *, status IN ('active', 'non_renewing') AS live,
        CASE currency_code WHEN 'EUR' THEN 1 WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92
        END AS budget,
        total_arr * budget AS gross, total_arr_discount * budget AS net
    FROM monthly_snapshot
)
SELECT DATE '2021-06-01' AS month, count(*) AS subscriptions, count(*) - count(budget) AS unrated,
    coalesce(sum(gross) FILTER (live), 0) AS arr_excl_discount,
    coalesce(sum(net) FILTER (live), 0) AS arr_incl_discount,
    arr_excl_discount / 12 AS mrr_excl_discount, arr_incl_discount / 12 AS mrr_incl_discount,
    coalesce(sum(gross) FILTER (customer_churn AND status = 'cancelled'), 0) AS churned,
    coalesce(sum(gross) FILTER (customer_new), 0) AS new_clients,
    coalesce(sum(gross) FILTER (subscription_new AND NOT customer_new), 0) AS cross_sell
FROM revalued
