-- Leaves out the message itself, which holds the time of processing.
SELECT 'cdc_test' AS db, 'user_info' AS table_name, op, 'mysql-bin.' || log_file AS source_file,
    coalesce(log_pos, 0) AS source_pos, coalesce(log_row, 0) AS source_row,
    coalesce(changed_ms, 0) AS source_ts_ms, before_json <> '{}' AS has_before,
    if(op = 'd', before_id, after_id) AS id, if(op = 'd', before_name, after_name) AS name,
    if(op = 'd', before_age, after_age) AS age, if(op = 'd', before_city, after_city) AS city
FROM user_images
WHERE log_file >= 999700
UNION ALL BY NAME
SELECT 'school_test' AS db, 'teacher_info' AS table_name, r.op,
    'mysql-bin.' || coalesce(r.log_file, 999600) AS source_file, coalesce(r.log_pos, 0) AS source_pos,
    coalesce(r.log_row, 0) AS source_row,
    coalesce(floor(epoch_us(r.changed_at) / 1000)::BIGINT, 0) AS source_ts_ms,
    r.before_row IS NOT NULL AS has_before, p.teacher_id AS id,
    p.* EXCLUDE (teacher_id, image, op, log_file, log_pos, log_row)
FROM (
    SELECT *, if(op = 'd', 'before', 'after') AS image
    FROM teacher_changes WHERE op IN ('r', 'c', 'u', 'd')
    UNION ALL BY NAME
    SELECT id AS teacher_id, 'r' AS op, 'snapshot' AS image FROM teacher_info
) r
LEFT JOIN (SELECT DISTINCT * FROM plain_teachers) p
    ON p.teacher_id = r.teacher_id AND p.image = r.image
    AND [p.log_file, p.log_pos, p.log_row] IS NOT DISTINCT FROM [r.log_file, r.log_pos, r.log_row]
