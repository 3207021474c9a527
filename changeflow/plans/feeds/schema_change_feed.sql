SELECT msg_id, db, table_name, log_file, log_pos, changed_at, ddl FROM mysql_statements
