-- uses: priced_history
WITH newest AS (
    SELECT range::DATE AS day, entity, id, max({'at': updated_at_utc, 'seq': version_seq}) AS version
    FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2021-10-01', INTERVAL 1 DAY)
    JOIN priced_history ON updated_at < range + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT day, entity, currency_code, count(*) AS subscriptions, sum(total_mrr) AS total_mrr,
    sum(total_mrr_discount) AS total_mrr_discount
FROM (SELECT day, entity, id, version['at'] AS updated_at_utc, version['seq'] AS version_seq FROM newest)
JOIN priced_history USING (entity, id, updated_at_utc, version_seq)
WHERE status IN ('active', 'non_renewing') AND NOT deleted
GROUP BY ALL
