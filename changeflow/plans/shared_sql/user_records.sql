-- The records of user_info that can be applied.
SELECT *, [log_file, log_pos, log_row] AS place, if(op = 'd', before_id, after_id) AS subject_id
FROM user_changes
WHERE op IN ('r', 'c', 'u', 'd') AND subject_id IS NOT NULL
