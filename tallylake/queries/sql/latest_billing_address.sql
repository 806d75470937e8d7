-- uses: latest_customers
SELECT entity, customer_id, address_log.* EXCLUDE (entity, customer_id, loaded_at)
FROM address_log
SEMI JOIN (SELECT entity, id AS customer_id, updated_at_utc, version_seq FROM latest_customers)
    USING (entity, customer_id, updated_at_utc, version_seq)
QUALIFY row_number() OVER (PARTITION BY entity, customer_id ORDER BY loaded_at DESC) = 1
