-- uses: customer_hierarchy_roots, latest_subscriptions_eur
WITH RECURSIVE accounts AS (
    SELECT account.entity, account.id, parent_id, root_id, coalesce(sum(arr_eur), 0) AS own_arr_eur
    FROM customer_hierarchy_roots account
    LEFT JOIN (FROM latest_subscriptions_eur WHERE status IN ('active', 'non_renewing')) live
        ON live.entity = account.entity AND live.customer_id = account.id
    WHERE NOT unresolved
    GROUP BY ALL
), credited AS (
    SELECT entity, id, own_arr_eur AS arr FROM accounts
    UNION ALL
    SELECT entity, parent_id, arr FROM credited JOIN accounts USING (entity, id) WHERE parent_id IS NOT NULL
)
SELECT entity, id, root_id, count(*) - 1 AS descendants, own_arr_eur, sum(arr) AS total_arr_eur
FROM accounts JOIN credited USING (entity, id)
GROUP BY ALL
