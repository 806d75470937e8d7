-- uses: nested_addresses
SELECT * EXCLUDE (place) RENAME (parent_id AS customer_id)
FROM nested_addresses
WHERE place = 'customers.billing_address'
