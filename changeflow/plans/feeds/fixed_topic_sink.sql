WITH sent AS (
    SELECT *, string_split(rtrim(topic, '.'), '.') AS pieces,
        coalesce(before_without_nulls, '{}')::JSON AS old_row,
        coalesce(after_without_nulls, '{}')::JSON AS new_row
    FROM json_messages
    WHERE feed = 'mysql' AND op IN ('r', 'c', 'u', 'd') AND len(pieces) >= 3
)
SELECT 'cdc_test' AS topic,
    json_object(
        'db', pieces[2], 'tableName', pieces[3], 'before', old_row, 'after', new_row, 'op', op
    )::VARCHAR AS message,
    pieces[2] AS db, pieces[3] AS table_name, op,
    len(json_keys(old_row))::INT AS before_fields, len(json_keys(new_row))::INT AS after_fields,
    before_integers['id'] AS before_id, after_integers['id'] AS after_id
FROM sent
