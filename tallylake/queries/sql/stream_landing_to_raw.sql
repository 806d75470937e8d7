-- uses: nested_objects
SELECT endpoint, line_id, entity, id, updated_at, updated_at_utc, version_seq, (
    SELECT count(*) FROM nested_objects child
    WHERE child.line_id = line.line_id AND split_part(place, '.', 1) = endpoint AND place IN (
        'subscriptions.addons[]', 'subscriptions.contract_term', 'subscriptions.event_based_addons[]',
        'subscriptions.charged_event_based_addons[]', 'subscriptions.coupons[]',
        'customers.billing_address', 'customers.contacts[]', 'customers.balances[]')
) AS child_rows
FROM accepted_lines line
