-- The difference of the two row numbers is constant exactly within a run of equal states.
-- uses: subscription_versions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY updated_at_utc, version_seq) AS place,
        place - row_number() OVER (
            PARTITION BY entity, id, customer_id, status, plan_id, plan_amount, currency_code, deleted
            ORDER BY updated_at_utc, version_seq) AS run
    FROM subscription_versions
), runs AS (
    SELECT entity, id, run, customer_id, status, plan_id, plan_amount, currency_code, deleted,
        min(place) AS first_place, min(updated_at_utc) AS valid_from_utc, count(*) AS versions
    FROM numbered GROUP BY ALL
)
SELECT entity, id, row_number() OVER in_order::INTEGER AS period_no, valid_from_utc,
    lead(valid_from_utc) OVER in_order AS valid_to_utc, versions,
    customer_id, status, plan_id, plan_amount, currency_code, deleted
FROM runs
WINDOW in_order AS (PARTITION BY entity, id ORDER BY first_place)
