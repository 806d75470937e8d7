-- uses: kpi_series
SELECT DATE '2021-06-01' AS month, coalesce(sum(subscriptions), 0)::BIGINT AS subscriptions,
    coalesce(sum(COLUMNS(* EXCLUDE (month, entity, subscriptions))), 0)
FROM kpi_series
WHERE kpi_series.month = '2021-06-01'
