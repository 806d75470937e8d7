-- uses: live_rows
SELECT entity, date_trunc('month', current_term_end)::DATE AS renewal_month,
    count(*) FILTER (status = 'active') AS renewing, count(*) FILTER (status = 'non_renewing') AS ending,
    coalesce(sum(arr_eur) FILTER (status = 'active'), 0) AS renewing_arr_eur,
    coalesce(sum(arr_eur) FILTER (status = 'non_renewing'), 0) AS ending_arr_eur
FROM live_rows
WHERE month = '2021-06-01'
GROUP BY ALL
