-- uses: monthly_snapshot
SELECT entity, customer_id, company, count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'non_renewing') AS non_renewing,
    coalesce(sum(arr_eur) FILTER (status = 'cancelled'), 0) AS churned_arr_eur,
    coalesce(sum(arr_eur) FILTER (status = 'non_renewing'), 0) AS ending_arr_eur
FROM monthly_snapshot
WHERE customer_churn
GROUP BY ALL
