-- uses: nested_objects
SELECT line_id, entity, parent_id, updated_at, updated_at_utc, version_seq, place,
    f['first_name'].text AS first_name, f['last_name'].text AS last_name, f['email'].text AS email,
    f['company'].text AS company, f['phone'].text AS phone, f['line1'].text AS line1, f['line2'].text AS line2,
    f['line3'].text AS line3, f['city'].text AS city, f['state'].text AS state, f['state_code'].text AS state_code,
    f['zip'].text AS zip, f['country'].text AS country, f['validation_status'].text AS validation_status,
    f['object'].text AS object
FROM nested_objects
WHERE place IN ('customers.billing_address', 'subscriptions.shipping_address')
