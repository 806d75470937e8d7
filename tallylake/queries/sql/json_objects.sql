-- Every object at any depth of the lines and pages, with a map f from its keys to each way of reading their value.
-- uses: json_documents
WITH nodes AS (
    SELECT source, doc_id, entity, node.id AS node_id, node.parent, node.fullkey AS path, node.key, node.type,
        node.value ->> '$' AS text
    FROM json_documents, json_tree(try_cast(body AS JSON)) node
    WHERE source != 'rates'
), numbers AS (
    SELECT *, try_cast(trunc(try_cast(text AS DECIMAL(38, 18))) AS BIGINT) AS whole,
        CASE WHEN whole BETWEEN -9223372036 AND 9223372036 THEN whole END AS epoch
    FROM nodes
), members AS (
    SELECT source, doc_id, parent AS node_id, map_from_entries(list((key, {
        'type': type,
        'text': text,
        'whole': whole,
        'epoch': epoch,
        'utc': make_timestamp(epoch * 1000000),
        'wall': timezone(zones.name, to_timestamp(epoch)),
        'flag': CASE WHEN lower(text) IN ('true', '1', '1.0') THEN true
            WHEN lower(text) IN ('false', '0', '0.0') THEN false END
    }))) AS f
    FROM numbers
    LEFT JOIN billing_sites USING (entity)
    LEFT JOIN pg_timezone_names() zones ON zones.name = billing_sites.timezone
    WHERE parent IS NOT NULL
    GROUP BY ALL
)
SELECT source, doc_id, entity, path, try_cast(key AS INTEGER) AS position, f
FROM nodes LEFT JOIN members USING (source, doc_id, node_id)
WHERE type = 'OBJECT'
