-- Snapshot rows and records with a known operation, with their topic's pieces and JSON images.
SELECT *,
    floor(epoch_us(changed_at) * 0.001)::BIGINT AS changed_ms,
    floor(epoch_us(arrived_at) * 0.001)::BIGINT AS arrived_ms,
    string_split(rtrim(topic, '.'), '.') AS pieces,
    {'id': before_id, 'name': before_name, 'age': before_age, 'city': before_city} AS before,
    {'id': after_id, 'name': after_name, 'age': after_age, 'city': after_city} AS after,
    json_merge_patch('{}', to_json(before)) AS before_json,
    json_merge_patch('{}', to_json(after)) AS after_json,
    json_object(
        'db', pieces[2], 'tableName', pieces[3],
        'before', before_json, 'after', after_json, 'op', op
    )::VARCHAR AS compact_message
FROM (
    SELECT * FROM user_changes WHERE op IN ('r', 'c', 'u', 'd')
    UNION ALL BY NAME
    SELECT 'src1.cdc_test.user_info' AS topic, 'r' AS op, 999700 AS log_file,
        id AS after_id, name AS after_name, age AS after_age, city AS after_city
    FROM user_info
)
