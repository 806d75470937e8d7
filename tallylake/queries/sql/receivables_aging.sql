-- uses: page_records, latest_fx_rates
WITH invoices AS (
    SELECT entity, f['customer_id'].text AS customer_id, f['currency_code'].text AS currency_code,
        f['amount_due'].whole AS due, (DATE '2022-01-01' - f['date'].utc::DATE)::INTEGER AS days
    FROM page_records
    WHERE endpoint = 'invoices' AND id != '' AND updated_at IS NOT NULL
    WINDOW same_id AS (PARTITION BY entity, id)
    QUALIFY bool_or(deleted) OVER same_id IS NOT TRUE AND row_number() OVER (
        same_id ORDER BY updated_at DESC, coalesce(resource_version, 0) DESC, page_id DESC,
            regexp_extract(path, '\d+')::INTEGER DESC) = 1
), rates AS (
    SELECT currency_code, 1 / arg_max(rate, payload_id) AS in_eur
    FROM latest_fx_rates WHERE base = 'EUR' AND rate > 0 GROUP BY ALL
)
SELECT entity, customer_id, currency_code,
    CASE WHEN days > 90 THEN 'over 90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
        WHEN days IS NOT NULL THEN '0-30' ELSE 'undated' END AS age_band,
    count(*) AS invoices, max(days) AS oldest_days, sum(due)::BIGINT AS amount_due,
    sum(due * if(currency_code = 'EUR', 1, in_eur)) AS amount_due_eur
FROM invoices LEFT JOIN rates USING (currency_code)
WHERE due > 0
GROUP BY ALL
