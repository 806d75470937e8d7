-- uses: flatten_contract_term, current_lines
SELECT term.* EXCLUDE (line_id)
FROM flatten_contract_term term JOIN subscription_lines USING (line_id)
WHERE line_id IN (SELECT line_id FROM current_lines WHERE endpoint = 'subscriptions')
QUALIFY row_number() OVER (PARTITION BY term.entity, subscription_id ORDER BY landed_at DESC, line_id DESC) = 1
