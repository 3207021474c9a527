SELECT msg_id, full_name AS table_name, op, payload FROM oracle_changes WHERE is_new_row
