-- uses: report_months, load_fx_rates
SELECT month, currency_code, date AS rate_date, 1 / rate AS rate
FROM report_months JOIN load_fx_rates ON date <= month_end
WHERE base = 'EUR' AND load_fx_rates.rate > 0 AND currency_code != 'EUR'
QUALIFY row_number() OVER (PARTITION BY month, currency_code ORDER BY date DESC, payload_id DESC) = 1
UNION ALL
SELECT month, 'EUR', month_end::DATE, 1 FROM report_months
