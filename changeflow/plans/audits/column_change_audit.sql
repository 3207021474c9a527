WITH updates AS (
    SELECT * FROM oracle_changes WHERE op = 'u'
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1
)
SELECT msg_id, full_name AS table_name, after_integers['ID'] AS row_id, commit_scn, column_name,
    before ->> column_name AS old_value, after ->> column_name AS new_value
FROM updates, unnest(list_intersect(json_keys(before), json_keys(after))) AS t(column_name)
WHERE (before -> column_name)::VARCHAR <> (after -> column_name)::VARCHAR
