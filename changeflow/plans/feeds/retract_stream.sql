SELECT record_id, coalesce(log_file, 999700) AS log_file, coalesce(log_pos, 0) AS log_pos,
    coalesce(log_row, 0) AS log_row, NOT removes AS is_add, id, name, age, city
FROM steps_from_snapshot
