-- uses: accepted_lines
SELECT endpoint, line_id, entity, verdict, id, updated_at, updated_at_utc, version_seq
FROM judged_lines LEFT JOIN accepted_lines USING (endpoint, line_id, entity)
