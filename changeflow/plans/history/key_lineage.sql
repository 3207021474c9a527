WITH RECURSIVE departures AS (
    SELECT record_id, place, op, before_id, after_id FROM distinct_user_records
    WHERE op = 'd' OR (op = 'u' AND before_id <> after_id)
), moves AS (
    SELECT m.*, n.record_id AS next_id, n.op AS next_op
    FROM departures m LEFT JOIN departures n ON n.before_id = m.after_id AND n.place > m.place
    WHERE m.op = 'u'
    QUALIFY row_number() OVER (PARTITION BY m.record_id ORDER BY n.place) = 1
), walks AS (
    SELECT record_id, before_id AS old_id, after_id AS new_id, after_id AS final_id,
        1::BIGINT AS hops, next_id, next_op
    FROM moves
    UNION ALL
    SELECT w.record_id, old_id, new_id, m.after_id, hops + 1, m.next_id, m.next_op
    FROM walks w JOIN moves m ON m.record_id = w.next_id
)
SELECT record_id, old_id, new_id, final_id, hops, next_op IS NOT NULL AS deleted
FROM walks
WHERE next_op IS DISTINCT FROM 'u'
