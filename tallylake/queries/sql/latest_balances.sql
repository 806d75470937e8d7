-- uses: explode_balances, current_lines
SELECT DISTINCT * EXCLUDE (line_id, position)
FROM explode_balances
WHERE line_id IN (SELECT line_id FROM current_lines WHERE endpoint = 'customers')
