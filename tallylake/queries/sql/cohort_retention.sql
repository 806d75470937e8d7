-- uses: live_rows
WITH paying AS (
    SELECT month, entity, customer_id, sum(arr_eur) AS arr_eur FROM live_rows WHERE customer_id IS NOT NULL GROUP BY ALL
), members AS (
    FROM (SELECT entity, customer_id, min(month) AS cohort FROM paying GROUP BY ALL)
    JOIN report_months ON month >= cohort
)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS age, count(*) AS cohort_size,
    count(paying.month) AS retained, count(paying.month) / count(*) AS retention, coalesce(sum(arr_eur), 0) AS arr_eur
FROM members LEFT JOIN paying USING (month, entity, customer_id)
GROUP BY ALL
