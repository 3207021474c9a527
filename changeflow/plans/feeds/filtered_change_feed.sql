WITH crossings AS (
    SELECT *, coalesce(before_id, after_id) AS old_id,
        op <> 'd' AND coalesce(after_age >= 60, false) AS enters,
        op <> 'c' AND coalesce(before_age >= 60, true) AS leaves,
        enters AND leaves AND old_id = after_id AS stays
    FROM user_records
)
SELECT record_id, log_file, log_pos, log_row, if(stays, 'u', 'c') AS op,
    after_id AS id, after_name AS name, after_age AS age, after_city AS city
FROM crossings WHERE enters
UNION ALL
SELECT record_id, log_file, log_pos, log_row, 'd', old_id, NULL, NULL, NULL
FROM crossings WHERE leaves AND NOT stays
