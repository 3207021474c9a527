WITH fresh AS (
    SELECT * FROM user_steps
    WHERE place > (
        SELECT coalesce(max([log_file, log_pos, log_row]), []) FROM user_changes
        WHERE arrived_at < TIMESTAMPTZ '2023-01-12 20:00:00+00'
    )
)
SELECT * FROM user_info2 WHERE id NOT IN (SELECT id FROM fresh)
UNION ALL
SELECT id, name, age, city FROM fresh
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1 AND NOT removes
