SELECT record_id, subject_id AS id, op, -leader.rank AS leader_record_id, leader.op AS leader_op,
    leader.op = 'd' AND op <> 'd' AS revives_row
FROM (
    SELECT *, max({'place': place, 'rank': -record_id, 'op': op}) OVER (
        PARTITION BY subject_id ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS leader
    FROM user_records
)
WHERE leader.place > place
