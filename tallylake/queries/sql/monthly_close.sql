-- May is the first month closed, so only June is compared.
-- uses: movement_backfill
SELECT month, entity, count(*) AS subscriptions,
    count(total_arr_prev_month) FILTER (month = '2021-06-01') AS compared,
    coalesce(sum(arr_eur) FILTER (status IN ('active', 'non_renewing')), 0) AS arr_eur,
    coalesce(sum(rx_result) FILTER (month = '2021-06-01'), 0) AS rx_result,
    coalesce(sum(arr_diff_eur) FILTER (month = '2021-06-01'), 0) AS arr_diff_eur
FROM movement_backfill
WHERE month IN ('2021-05-01', '2021-06-01')
GROUP BY ALL
