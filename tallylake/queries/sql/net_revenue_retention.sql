-- uses: live_rows
WITH paying AS (
    SELECT month, entity, customer_id, sum(arr_eur) AS arr FROM live_rows WHERE customer_id IS NOT NULL GROUP BY ALL
), base AS (
    SELECT (month + INTERVAL 1 YEAR)::DATE AS month, entity, customer_id, arr AS arr_then FROM paying WHERE arr > 0
)
SELECT month, entity, count(*) AS customers, count(*) FILTER (coalesce(arr, 0) <= 0) AS lost_customers,
    sum(arr_then) AS base_arr_eur, sum(coalesce(arr, 0)) AS current_arr_eur,
    current_arr_eur / base_arr_eur AS net_retention,
    sum(least(coalesce(arr, 0), arr_then)) / base_arr_eur AS gross_retention
FROM base LEFT JOIN paying USING (month, entity, customer_id)
WHERE month <= '2021-09-01'
GROUP BY month, entity
