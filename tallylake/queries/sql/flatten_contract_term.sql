-- uses: nested_objects
SELECT line_id, entity, parent_id AS subscription_id, updated_at, updated_at_utc, version_seq,
    f['id'].text AS id, f['status'].text AS status, f['billing_cycle'].text AS billing_cycle,
    f['action_at_term_end'].text AS action_at_term_end, f['object'].text AS object,
    f['contract_start'].wall AS contract_start, f['contract_end'].wall AS contract_end,
    f['created_at'].wall AS created_at
FROM nested_objects
WHERE place = 'subscriptions.contract_term'
