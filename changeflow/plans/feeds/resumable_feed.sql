SELECT msg_id, db, table_name, epoch_ms(source_ts_ms)::DATE AS change_date, op, payload
FROM mysql_changes
