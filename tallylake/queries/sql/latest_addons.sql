-- uses: latest_subscriptions
SELECT DISTINCT entity, subscription_id, updated_at_utc, version_seq, id, quantity, unit_price, amount
FROM addon_log
SEMI JOIN (SELECT entity, id AS subscription_id, updated_at_utc, version_seq FROM latest_subscriptions)
    USING (entity, subscription_id, updated_at_utc, version_seq)
