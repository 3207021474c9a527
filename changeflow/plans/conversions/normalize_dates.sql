SELECT teacher_id AS id, born_on, contract_end FROM plain_teachers WHERE image = 'snapshot'
