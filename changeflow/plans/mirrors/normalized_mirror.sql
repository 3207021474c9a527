SELECT teacher_id AS id, name, born_on, contract_end, shift_start, hired_at, updated_at,
    salary, fund_units, card_no, grad_year
FROM (
    SELECT * FROM plain_teachers WHERE image = 'snapshot' OR (image = 'after' AND op <> 'd')
    UNION ALL BY NAME
    SELECT teacher_id, op, log_file, log_pos, log_row FROM teacher_changes WHERE op = 'd'
)
QUALIFY op IS DISTINCT FROM 'd' AND 1 = row_number() OVER (
    PARTITION BY teacher_id ORDER BY log_file DESC NULLS LAST, log_pos DESC, log_row DESC
)
