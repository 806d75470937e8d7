-- uses: live_rows
SELECT month, entity, count(*) AS subscriptions, count(*) - count(rate * constant_rate) AS unrated,
    coalesce(sum(total_arr * rate) FILTER (constant_rate IS NOT NULL), 0) AS arr_eur,
    coalesce(sum(total_arr * constant_rate) FILTER (rate IS NOT NULL), 0) AS arr_constant_eur
FROM live_rows
LEFT JOIN (SELECT currency_code, rate AS constant_rate FROM month_end_fx_rates WHERE month = '2020-12-01')
    USING (currency_code)
GROUP BY ALL
