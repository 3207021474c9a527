SELECT teacher_id AS id, salary, fund_units FROM plain_teachers WHERE image = 'snapshot'
