-- Leaves out after_json, whose spelling of dates and decimals is the writer's own.
SELECT db, table_name, 'r' AS op, id, next_log_file, len(json_keys(image))::INT AS field_count,
    len([k FOR k IN json_keys(image) IF json_type(image -> k) = 'NULL'])::INT AS null_count
FROM (
    SELECT 'cdc_test', 'user_info', id, 999700, to_json(u) FROM user_info u
    UNION ALL
    SELECT 'school_test', 'teacher_info', id, 999600, to_json(t) FROM teacher_info t
) AS exported(db, table_name, id, next_log_file, image)
