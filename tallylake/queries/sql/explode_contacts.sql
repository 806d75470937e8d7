-- uses: nested_objects
SELECT line_id, entity, parent_id AS customer_id, updated_at, updated_at_utc, version_seq, position,
    f['id'].text AS id, f['first_name'].text AS first_name, f['last_name'].text AS last_name,
    f['email'].text AS email, f['phone'].text AS phone, f['object'].text AS object
FROM nested_objects
WHERE place = 'customers.contacts[]'
