-- uses: report_months
WITH RECURSIVE states AS (
    SELECT month, entity, id,
        CASE WHEN deleted THEN 'deleted' WHEN status IS NULL THEN 'unknown' ELSE status END AS state
    FROM report_months JOIN subscription_log ON updated_at < month_end
    QUALIFY row_number() OVER (
        PARTITION BY month, entity, id ORDER BY updated_at_utc DESC, version_seq DESC, loaded_at DESC) = 1
), opening AS (
    SELECT entity, state, count(*) FILTER (month = '2021-09-01')::DOUBLE AS expected FROM states GROUP BY ALL
), observed AS (
    SELECT one.entity, one.state, next.state AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY one.entity, one.state) AS share
    FROM states one
    JOIN states next ON next.entity = one.entity AND next.id = one.id AND next.month = one.month + INTERVAL 1 MONTH
    GROUP BY one.entity, one.state, next.state
), moves AS (
    FROM observed
    UNION ALL
    SELECT entity, state, state, if((entity, state) IN (SELECT (entity, state) FROM observed), 0, 1) FROM opening
), projection AS (
    SELECT entity, 0 AS step, state, expected FROM opening
    UNION ALL
    SELECT entity, step + 1, next_state, sum(expected * share)
    FROM projection JOIN moves USING (entity, state) WHERE step < 12 GROUP BY ALL
)
SELECT * FROM projection
