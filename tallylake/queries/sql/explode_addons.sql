-- uses: nested_objects
SELECT line_id, entity, parent_id AS subscription_id, updated_at, updated_at_utc, version_seq, position,
    f['id'].text AS id, f['object'].text AS object, f['quantity'].whole AS quantity,
    f['unit_price'].whole AS unit_price, f['amount'].whole AS amount
FROM nested_objects
WHERE place = 'subscriptions.addons[]'
