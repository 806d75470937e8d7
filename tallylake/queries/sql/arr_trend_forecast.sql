-- uses: live_rows
WITH points AS (
    SELECT entity, plan_id, x, coalesce(sum(arr_eur), 0) AS y
    FROM (
        SELECT entity, plan_id, date_diff('month', DATE '2020-01-01', month) AS x, arr_eur FROM live_rows
        UNION ALL SELECT entity, plan_id, unnest(range(21)), NULL FROM (SELECT DISTINCT entity, plan_id FROM live_rows)
    )
    GROUP BY ALL
), fitted AS (
    SELECT *, regr_intercept(y, x) OVER series AS intercept, regr_slope(y, x) OVER series AS slope
    FROM points WINDOW series AS (PARTITION BY entity, plan_id)
), lines AS (
    SELECT entity, plan_id, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
    FROM fitted GROUP BY ALL
)
SELECT entity, plan_id, (DATE '2020-01-01' + to_months(x))::DATE AS month, intercept, slope, rmse,
    greatest(intercept + slope * x, 0) AS forecast_arr_eur
FROM (SELECT *, unnest([21, 22, 23]) AS x FROM lines)
