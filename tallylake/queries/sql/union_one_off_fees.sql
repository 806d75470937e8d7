-- uses: nested_objects
SELECT line_id, entity, parent_id AS subscription_id, updated_at, updated_at_utc, version_seq,
    if(place LIKE '%charged%', 'charged', 'pending') AS fee_kind, position,
    f['id'].text AS id, f['on_event'].text AS on_event, f['quantity'].whole AS quantity,
    f['unit_price'].whole AS unit_price, f['last_charged_at'].wall AS last_charged_at
FROM nested_objects
WHERE place IN ('subscriptions.event_based_addons[]', 'subscriptions.charged_event_based_addons[]')
