-- uses: explode_addons
SELECT line_id, entity, id, updated_at, updated_at_utc, version_seq,
    f['customer_id'].text AS customer_id, f['status'].text AS status, f['plan_id'].text AS plan_id,
    f['plan_quantity'].whole AS plan_quantity, f['plan_unit_price'].whole AS plan_unit_price,
    f['plan_amount'].whole AS plan_amount, f['setup_fee'].whole AS setup_fee, f['mrr'].whole AS mrr,
    f['currency_code'].text AS currency_code, try_cast(f['billing_period'].whole AS INTEGER) AS billing_period,
    f['billing_period_unit'].text AS billing_period_unit, f['created_at'].wall AS created_at,
    f['started_at'].wall AS started_at, f['activated_at'].wall AS activated_at,
    f['current_term_start'].wall AS current_term_start, f['current_term_end'].wall AS current_term_end,
    f['next_billing_at'].wall AS next_billing_at, f['cancelled_at'].wall AS cancelled_at,
    f['due_since'].wall AS due_since, f['start_date'].wall AS start_date, f['pause_date'].wall AS pause_date,
    f['resume_date'].wall AS resume_date, f['auto_collection'].text AS auto_collection,
    f['cf_account_id'].text AS cf_account_id, f['po_number'].text AS po_number,
    f['invoice_notes'].text AS invoice_notes, f['deleted'].flag AS deleted,
    f['base_currency_code'].text AS base_currency_code, f['created_from_ip'].text AS created_from_ip,
    f['cf_account_name'].text AS cf_account_name, f['coupon'].text AS coupon, f['object'].text AS object,
    addons_quantity, addons_amount
FROM accepted_lines
LEFT JOIN (
    SELECT line_id, try_cast(sum(coalesce(quantity, 0)) AS BIGINT) AS addons_quantity,
        try_cast(sum(coalesce(amount, 0)) AS BIGINT) AS addons_amount
    FROM explode_addons GROUP BY line_id
) USING (line_id)
WHERE endpoint = 'subscriptions'
