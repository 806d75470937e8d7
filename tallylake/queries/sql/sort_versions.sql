-- uses: subscription_versions
WITH companies AS (
    SELECT entity, id AS customer_id, company FROM customer_log WHERE updated_at < '2021-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY entity, id ORDER BY updated_at_utc DESC, version_seq DESC, loaded_at DESC) = 1
)
SELECT row_number() OVER (
        ORDER BY company NULLS LAST, updated_at DESC, entity, id, updated_at_utc DESC, version_seq DESC) AS position,
    company, entity, id, updated_at, updated_at_utc, version_seq, status
FROM subscription_versions LEFT JOIN companies USING (entity, customer_id)
WHERE updated_at < '2021-07-01'
