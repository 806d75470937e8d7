SELECT DISTINCT entity, subscription_id AS id, updated_at_utc, version_seq, addon_log.id AS addon_id,
    quantity, unit_price, amount
FROM addon_log
