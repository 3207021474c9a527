SELECT record_id, op, if(finding IN ('no_before', 'key_exists'), after_id, before_id) AS id, finding
FROM (
    SELECT r.*,
        CASE
            WHEN r.op = 'u' AND r.before_id IS NULL THEN 'no_before'
            WHEN r.op IN ('u', 'd') AND b.old_row IS NULL THEN 'missing_row'
            WHEN (r.op = 'c' OR (r.op = 'u' AND r.before_id <> r.after_id))
                AND a.old_row IS NOT NULL THEN 'key_exists'
            WHEN r.op = 'u' AND b.old_row IS DISTINCT FROM
                {'name': r.before_name, 'age': r.before_age, 'city': r.before_city}
                THEN 'stale_before'
        END AS finding
    FROM distinct_user_records r
    LEFT JOIN user_transitions b ON b.record_id = r.record_id AND b.id = r.before_id
    LEFT JOIN user_transitions a ON a.record_id = r.record_id AND a.id = r.after_id
    WHERE r.log_file >= 999700
)
WHERE finding IS NOT NULL
