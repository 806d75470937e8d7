-- uses: latest_customers
WITH RECURSIVE marks AS (
    SELECT entity, id, unnest(['vat ' || nullif(upper(trim(vat_number, ' ')), ''),
        'holding ' || nullif(upper(trim(cf_holding_id, ' ')), '')]) AS mark
    FROM latest_customers
), neighbours AS (
    SELECT DISTINCT one.mark, other.mark AS next_mark
    FROM marks one JOIN marks other USING (entity, id) WHERE one.mark IS NOT NULL AND other.mark IS NOT NULL
), reach AS (
    FROM neighbours
    UNION
    SELECT reach.mark, neighbours.next_mark FROM reach JOIN neighbours ON neighbours.mark = reach.next_mark
), labelled AS (
    SELECT entity, id, coalesce(min(next_mark), [entity, id]::VARCHAR) AS label
    FROM marks LEFT JOIN reach USING (mark) GROUP BY entity, id
), groups AS (
    SELECT label, first(entity ORDER BY entity, id) AS group_entity, first(id ORDER BY entity, id) AS group_id,
        count(*) AS group_size, count(DISTINCT entity)::INTEGER AS group_sites
    FROM labelled GROUP BY label
)
SELECT * EXCLUDE (label) FROM labelled JOIN groups USING (label)
