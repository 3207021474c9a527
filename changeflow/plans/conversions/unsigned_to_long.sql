SELECT teacher_id AS id, card_no, coalesce(card_no < 0, false) AS wrapped
FROM plain_teachers
WHERE image = 'snapshot'
