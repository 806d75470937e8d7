-- uses: accepted_lines
SELECT line_id, entity, id, updated_at, updated_at_utc, version_seq,
    coalesce(f['company'].text, f['name'].text) AS company, f['vat_number'].text AS vat_number,
    f['cf_holding_id'].text AS cf_holding_id, f['relationship'].text AS relationship,
    f['consolidated_invoicing'].text AS consolidated_invoicing, f['created_at'].wall AS created_at,
    f['vat_number_validated_time'].wall AS vat_number_validated_time,
    f['promotional_credits'].whole AS promotional_credits, f['refundable_credits'].whole AS refundable_credits,
    f['excess_payments'].whole AS excess_payments, f['unbilled_charges'].whole AS unbilled_charges,
    f['business_customer_without_vat_number'].flag AS business_customer_without_vat_number,
    f['deleted'].flag AS deleted, f['use_default_hierarchy_settings'].text AS use_default_hierarchy_settings,
    f['parent_account_access'].text AS parent_account_access, f['child_account_access'].text AS child_account_access
FROM accepted_lines
WHERE endpoint = 'customers'
