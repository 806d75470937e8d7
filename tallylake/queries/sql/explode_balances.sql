-- uses: nested_objects
SELECT line_id, entity, parent_id AS customer_id, updated_at, updated_at_utc, version_seq, position,
    f['currency_code'].text AS currency_code, f['balance_currency_code'].text AS balance_currency_code,
    f['object'].text AS object, f['promotional_credits'].whole AS promotional_credits,
    f['refundable_credits'].whole AS refundable_credits, f['excess_payments'].whole AS excess_payments,
    f['unbilled_charges'].whole AS unbilled_charges
FROM nested_objects
WHERE place = 'customers.balances[]'
