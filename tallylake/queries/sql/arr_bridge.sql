-- uses: live_rows
WITH rated AS (
    SELECT month, entity, id, currency_code, rate, total_arr, arr_eur FROM live_rows WHERE arr_eur IS NOT NULL
), pairs AS (
    SELECT month, entity, now.arr_eur AS arr_now, earlier.arr_eur AS arr_then,
        now.currency_code = earlier.currency_code AS same_currency,
        (now.total_arr - earlier.total_arr) * now.rate AS resized,
        (now.rate - earlier.rate) * earlier.total_arr AS moved
    FROM rated now
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM rated) earlier
        USING (month, entity, id)
)
SELECT month, entity, coalesce(sum(arr_then), 0) AS opening,
    coalesce(sum(arr_now) FILTER (arr_then IS NULL), 0) AS added,
    coalesce(sum(arr_then) FILTER (arr_now IS NULL), 0) AS lost,
    coalesce(sum(greatest(resized, 0)) FILTER (same_currency), 0) AS upsell,
    coalesce(sum(greatest(-resized, 0)) FILTER (same_currency), 0) AS downsell,
    coalesce(sum(moved) FILTER (same_currency), 0) AS fx_effect,
    coalesce(sum(arr_now - arr_then) FILTER (NOT same_currency), 0) AS currency_switch,
    coalesce(sum(arr_now), 0) AS closing
FROM pairs
WHERE month BETWEEN '2020-02-01' AND '2021-09-01'
GROUP BY ALL
