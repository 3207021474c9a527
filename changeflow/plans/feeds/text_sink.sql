SELECT op, 'mysql-bin.' || log_file AS source_file, log_pos AS source_pos,
    log_row::INT AS source_row, source_ts_ms,
    len(json_keys(before))::INT AS before_fields, len(json_keys(after))::INT AS after_fields
FROM mysql_changes
