-- uses: latest_subscriptions, priced_history, latest_fx_rates
WITH rates AS (
    SELECT currency_code, 1 / arg_max(rate, payload_id) AS in_eur
    FROM latest_fx_rates WHERE base = 'EUR' AND rate > 0 GROUP BY ALL
)
SELECT entity, id, customer_id, status, plan_id, currency_code, total_mrr, total_mrr_discount,
    if(currency_code = 'EUR', 1, in_eur) AS rate,
    12 * total_mrr * rate AS arr_eur, 12 * total_mrr_discount * rate AS arr_discount_eur
FROM (FROM priced_history SEMI JOIN latest_subscriptions USING (entity, id, updated_at_utc, version_seq))
LEFT JOIN rates USING (currency_code)
