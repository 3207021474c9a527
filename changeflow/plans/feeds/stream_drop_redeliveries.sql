-- Any copy of a change may pass. Within one batch, the job passes the first.
SELECT db, table_name, log_file, log_pos, log_row, op, msg_key, msg_id, payload
FROM mysql_changes
QUALIFY row_number() OVER (PARTITION BY db, table_name, place, op, msg_key ORDER BY msg_id) = 1
