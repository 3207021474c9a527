SELECT t.id, t.name, p.born_on, p.contract_end, p.shift_start, p.hired_at, p.updated_at,
    t.salary, t.fund_units, t.card_no, t.grad_year
FROM teacher_info t JOIN plain_teachers p ON p.teacher_id = t.id AND p.image = 'snapshot'
