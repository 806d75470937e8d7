-- uses: live_rows
WITH standing AS (
    SELECT entity, id AS customer_id, updated_at_utc, version_seq FROM customer_log WHERE updated_at < '2021-07-01'
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at_utc DESC, version_seq DESC) = 1
), countries AS (
    SELECT entity, customer_id, nullif(upper(trim(country, ' ')), '') AS country
    FROM standing JOIN address_log USING (entity, customer_id, updated_at_utc, version_seq)
    QUALIFY row_number() OVER (PARTITION BY entity, customer_id ORDER BY loaded_at DESC) = 1
)
SELECT ['plan', 'country', 'entity', 'total'][1 + grouping(entity) + grouping(country) + grouping(plan_id)] AS level,
    entity, country, plan_id, count(*) AS subscriptions,
    count(DISTINCT (entity, customer_id)) FILTER (customer_id IS NOT NULL) AS customers,
    coalesce(sum(arr_eur), 0) AS arr_eur, coalesce(sum(arr_discount_eur), 0) AS arr_discount_eur
FROM live_rows LEFT JOIN countries USING (entity, customer_id)
WHERE month = '2021-06-01'
GROUP BY ROLLUP (entity, country, plan_id)
