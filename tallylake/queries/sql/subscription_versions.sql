-- Each subscription version, as last downloaded.
SELECT * FROM subscription_log
QUALIFY row_number() OVER (PARTITION BY entity, id, updated_at_utc, version_seq ORDER BY loaded_at DESC) = 1
