SELECT entity, updated_at_utc::DATE AS day, count(DISTINCT (id, updated_at_utc, version_seq)) AS versions,
    count(DISTINCT id) AS subscriptions, count(DISTINCT (id, updated_at_utc, version_seq)) FILTER (deleted) AS deletions
FROM subscription_log
GROUP BY ALL
