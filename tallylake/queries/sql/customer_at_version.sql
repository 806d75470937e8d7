-- uses: subscription_versions
SELECT version.entity, version.id, version.updated_at_utc, version.version_seq, customer_id, company, vat_number,
    known.deleted AS customer_deleted, known.updated_at_utc AS customer_updated_at_utc
FROM subscription_versions version
LEFT JOIN customer_log known
    ON known.entity = version.entity AND known.id = customer_id AND known.updated_at_utc <= version.updated_at_utc
QUALIFY row_number() OVER (
    PARTITION BY version.entity, version.id, version.updated_at_utc, version.version_seq
    ORDER BY known.updated_at_utc DESC, known.version_seq DESC, known.loaded_at DESC) = 1
