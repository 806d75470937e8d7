-- uses: live_rows
WITH sums AS (
    SELECT month, entity, customer_id, company, sum(arr_eur) AS arr_eur
    FROM live_rows WHERE customer_id IS NOT NULL AND arr_eur IS NOT NULL GROUP BY ALL
)
SELECT month, entity, row_number() OVER (site ORDER BY round(arr_eur) DESC, customer_id)::INTEGER AS rank,
    customer_id, company, arr_eur, arr_eur / nullif(sum(arr_eur) OVER site, 0) AS share
FROM sums
WINDOW site AS (PARTITION BY month, entity)
QUALIFY rank <= 10
