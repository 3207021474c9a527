SELECT teacher_id, op, log_file, log_pos, log_row, image, name, born_on, contract_end, shift_start,
    hired_at, updated_at, salary, fund_units, card_no, grad_year
FROM plain_teachers
WHERE image <> 'snapshot'
