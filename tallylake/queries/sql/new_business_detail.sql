-- uses: monthly_snapshot
SELECT entity, id, customer_id, company,
    CASE WHEN customer_new THEN 'new_customer' WHEN subscription_new THEN 'cross_sell' ELSE 'existing' END AS kind,
    status, plan_id, started_at, arr_eur
FROM monthly_snapshot
QUALIFY subscription_new
    OR customer_id IS NOT NULL AND bool_or(subscription_new OR customer_new) OVER (PARTITION BY entity, customer_id)
