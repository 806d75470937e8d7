-- The objects inside accepted lines. place reads like subscriptions.addons[] or customers.billing_address.
-- uses: accepted_lines
SELECT line_id, line.entity, id AS parent_id, updated_at, updated_at_utc, version_seq, position, nested.f,
    endpoint || regexp_replace(path[2:], '\[\d+\]$', '[]') AS place
FROM accepted_lines line
JOIN json_objects nested ON source = endpoint AND doc_id = line_id
