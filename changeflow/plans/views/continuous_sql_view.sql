-- Holds when the whole log is there at the first run, so that it forms a single version.
WITH results AS (
    SELECT version, city, (age // 10 * 10)::BIGINT AS decade, count(*) AS users
    FROM (SELECT 0 AS version, * FROM user_info UNION ALL SELECT 1, * FROM current_users)
    WHERE age >= 18
    GROUP BY ALL
), at_first AS (
    SELECT city, decade, users FROM results WHERE version = 0
), at_last AS (
    SELECT city, decade, users FROM results WHERE version = 1
)
SELECT 0::BIGINT AS version, true AS is_add, 1::BIGINT AS copies, * FROM at_first
UNION ALL
SELECT 1, false, 1, * FROM (SELECT * FROM at_first EXCEPT SELECT * FROM at_last)
UNION ALL
SELECT 1, true, 1, * FROM (SELECT * FROM at_last EXCEPT SELECT * FROM at_first)
