-- uses: priced_history, month_end_fx_rates
WITH newest AS (
    FROM report_months JOIN priced_history ON updated_at < month_end
    QUALIFY row_number() OVER (PARTITION BY month, entity, id ORDER BY updated_at_utc DESC, version_seq DESC) = 1
), flagged AS (
    SELECT *,
        customer_id IS NOT NULL
            AND count(*) FILTER (status IN ('cancelled', 'non_renewing')) OVER same_customer > 0
            AND count(*) FILTER (status IN ('active', 'future')) OVER same_customer = 0 AS customer_churn,
        coalesce(started_at >= month, false) AS subscription_new,
        coalesce(customer_id IS NOT NULL AND date_trunc('month', min(started_at) OVER same_customer) = month, false)
            AS customer_new
    FROM newest
    WHERE status = 'future' OR current_term_start <= month_end AND current_term_end >= month
    WINDOW same_customer AS (PARTITION BY month, entity, customer_id)
), companies AS (
    SELECT month, entity, id AS customer_id, company, deleted AS customer_deleted
    FROM report_months JOIN customer_log ON updated_at < month_end
    QUALIFY row_number() OVER (
        PARTITION BY month, entity, id ORDER BY updated_at_utc DESC, version_seq DESC, loaded_at DESC) = 1
)
SELECT month, entity, id, updated_at_utc, version_seq, customer_id, company, customer_deleted, status, plan_id,
    currency_code, coupon_id, started_at, current_term_end, rate,
    12 * total_mrr AS total_arr, 12 * total_mrr_discount AS total_arr_discount,
    total_plan_value * rate AS total_plan_value_eur, total_subscription_value * rate AS total_subscription_value_eur,
    total_mrr * rate AS mrr_eur, total_mrr_discount * rate AS mrr_discount_eur,
    total_arr * rate AS arr_eur, total_arr_discount * rate AS arr_discount_eur,
    customer_churn, subscription_new, customer_new
FROM flagged
LEFT JOIN companies USING (month, entity, customer_id)
LEFT JOIN month_end_fx_rates USING (month, currency_code)
WHERE NOT deleted
