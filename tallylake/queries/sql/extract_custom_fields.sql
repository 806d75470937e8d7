-- uses: accepted_lines
WITH declared AS (
    SELECT 'subscriptions' AS endpoint, unnest([
        'customer_id', 'status', 'plan_id', 'plan_quantity', 'plan_unit_price', 'plan_amount', 'setup_fee', 'mrr',
        'currency_code', 'billing_period', 'billing_period_unit', 'created_at', 'started_at', 'activated_at',
        'current_term_start', 'current_term_end', 'next_billing_at', 'cancelled_at', 'due_since', 'start_date',
        'pause_date', 'resume_date', 'auto_collection', 'cf_account_id', 'po_number', 'invoice_notes', 'deleted',
        'base_currency_code', 'created_from_ip', 'cf_account_name', 'coupon', 'object', 'addons', 'coupons',
        'contract_term', 'event_based_addons', 'charged_event_based_addons', 'shipping_address',
        'override_relationship', 'total_dues']) AS field
    UNION ALL
    SELECT 'customers', unnest([
        'company', 'vat_number', 'cf_holding_id', 'relationship', 'consolidated_invoicing', 'created_at',
        'vat_number_validated_time', 'promotional_credits', 'refundable_credits', 'excess_payments',
        'unbilled_charges', 'business_customer_without_vat_number', 'deleted', 'use_default_hierarchy_settings',
        'parent_account_access', 'child_account_access', 'name', 'billing_address', 'contacts', 'balances'])
), members AS (
    SELECT * EXCLUDE (f), unnest(map_keys(f)) AS field, unnest(map_values(f)) AS member FROM accepted_lines
)
SELECT endpoint, line_id, entity, id, updated_at_utc, version_seq, field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    member.text AS value
FROM members ANTI JOIN declared USING (endpoint, field)
WHERE field NOT IN ('id', 'updated_at', 'resource_version') AND member.type != 'NULL'
