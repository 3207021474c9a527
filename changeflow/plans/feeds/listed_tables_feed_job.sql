WITH kept AS (
    SELECT *, string_split(rtrim(topic, '.'), '.') AS pieces,
        coalesce(before_without_nulls, '{}')::JSON AS old_row,
        coalesce(after_without_nulls, '{}')::JSON AS new_row,
        if(op = 'd', before_integers['id'], after_integers['id']) AS row_id,
        if(op = 'd', before_strings['name'], after_strings['name']) AS name
    FROM mysql_changes
    WHERE (db = 'cdc_test' AND table_name = 'user_info')
        OR (db = 'school_test' AND table_name = 'teacher_info')
)
SELECT 'full' AS format, payload AS message, db, table_name, op,
    coalesce(len(json_keys(before)), 0)::INT AS before_fields,
    coalesce(len(json_keys(after)), 0)::INT AS after_fields, row_id, name
FROM kept
UNION ALL
SELECT 'compact',
    json_object(
        'db', pieces[2], 'tableName', pieces[3], 'before', old_row, 'after', new_row, 'op', op
    )::VARCHAR,
    pieces[2], pieces[3], op, len(json_keys(old_row))::INT, len(json_keys(new_row))::INT,
    row_id, name
FROM kept
WHERE len(pieces) >= 3
