SELECT msg_id, db, table_name, op, log_file, log_pos, log_row, changed_at,
    before IS NOT NULL AS has_before, after IS NOT NULL AS has_after, before_json, after_json
FROM mysql_changes
