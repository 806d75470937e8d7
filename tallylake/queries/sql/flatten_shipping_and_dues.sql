-- uses: nested_addresses
SELECT line.line_id, line.entity, id AS subscription_id, line.updated_at, line.updated_at_utc, line.version_seq,
    place IS NOT NULL AS has_shipping_address,
    address.* EXCLUDE (line_id, entity, parent_id, updated_at, updated_at_utc, version_seq, place),
    f['total_dues'].whole AS total_dues
FROM accepted_lines line
LEFT JOIN nested_addresses address ON address.line_id = line.line_id AND place = 'subscriptions.shipping_address'
WHERE endpoint = 'subscriptions' AND (has_shipping_address OR total_dues IS NOT NULL)
