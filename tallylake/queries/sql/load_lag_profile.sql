WITH versions AS (
    SELECT table_name, entity, id, updated_at_utc, version_seq, count(*) AS downloads,
        floor((epoch_us(min(loaded_at)) - epoch_us(updated_at_utc)) * 0.000001)::BIGINT AS lag
    FROM (
        SELECT 'subscription_log' AS table_name, entity, id, updated_at_utc, version_seq, loaded_at
        FROM subscription_log
        UNION ALL SELECT 'customer_log', entity, id, updated_at_utc, version_seq, loaded_at FROM customer_log
    )
    GROUP BY table_name, entity, id, updated_at_utc, version_seq
)
SELECT table_name, entity, date_trunc('month', updated_at_utc)::DATE AS month, count(*) AS versions,
    count(*) FILTER (downloads > 1) AS repeated, count(*) FILTER (lag > 86400) AS late,
    list(lag ORDER BY lag)[ceil(99 * count(*) / 100)::BIGINT] AS p99_lag_seconds, max(lag) AS max_lag_seconds
FROM versions
GROUP BY ALL
