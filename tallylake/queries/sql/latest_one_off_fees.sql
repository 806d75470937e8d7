-- uses: union_one_off_fees, current_lines
SELECT DISTINCT * EXCLUDE (line_id, position)
FROM union_one_off_fees
WHERE line_id IN (SELECT line_id FROM current_lines WHERE endpoint = 'subscriptions')
