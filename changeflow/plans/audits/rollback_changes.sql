WITH touches AS (
    SELECT *, date_trunc('hour', timezone('UTC', changed_at)) = '2023-01-12 19:00:00' AS in_run,
        coalesce(op IN ('u', 'd') AND before_id = id, false) AS was_there
    FROM user_entries
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS run_changes FROM touches WHERE in_run
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
)
SELECT id,
    CASE
        WHEN was_there THEN 'restore'
        WHEN op = 'c' OR (op = 'u' AND before_id IS NOT NULL) THEN 'delete'
        ELSE 'unknown'
    END AS action,
    if(was_there, before_name, NULL) AS name,
    if(was_there, before_age, NULL) AS age,
    if(was_there, before_city, NULL) AS city,
    run_changes,
    EXISTS (
        SELECT 1 FROM touches t WHERE t.id = f.id AND NOT t.in_run AND t.place > f.place
    ) AS conflict
FROM firsts f
