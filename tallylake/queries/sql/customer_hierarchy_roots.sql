-- uses: latest_customers
WITH RECURSIVE links AS (
    SELECT child.entity, child.id, parent.id AS parent_id
    FROM (SELECT entity, id, try_cast(relationship AS JSON) -> '$.parent_id' AS claim FROM latest_customers) child
    LEFT JOIN latest_customers parent
        ON parent.entity = child.entity AND parent.id = if(json_type(claim) = 'VARCHAR', claim ->> '$', NULL)
), tree AS (
    SELECT entity, id, id AS root_id, 0 AS depth FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.entity, links.id, root_id, depth + 1
    FROM tree JOIN links ON links.entity = tree.entity AND links.parent_id = tree.id
)
SELECT entity, id, parent_id, root_id, depth, root_id IS NULL AS unresolved
FROM links LEFT JOIN tree USING (entity, id)
