-- uses: judged_lines
SELECT endpoint, line_id, entity, f['id'].text AS id, f['updated_at'].wall AS updated_at,
    f['updated_at'].utc AS updated_at_utc, coalesce(f['resource_version'].whole, 0) AS version_seq, f
FROM judged_lines
WHERE verdict = 'accepted'
