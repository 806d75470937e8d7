-- uses: explode_contacts, current_lines
SELECT DISTINCT * EXCLUDE (line_id, position)
FROM explode_contacts
WHERE line_id IN (SELECT line_id FROM current_lines WHERE endpoint = 'customers')
