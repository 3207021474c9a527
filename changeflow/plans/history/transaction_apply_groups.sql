WITH RECURSIVE touches AS (
    SELECT DISTINCT * FROM (
        SELECT log_file, tx_id, unnest([before_id, after_id]) AS id FROM user_records
    )
    WHERE tx_id IS NOT NULL AND id IS NOT NULL
), links AS (
    SELECT DISTINCT log_file, a.tx_id, b.tx_id AS other
    FROM touches a JOIN touches b USING (log_file, id)
), reach AS (
    SELECT log_file, tx_id, min(other) AS origin FROM links GROUP BY ALL HAVING origin = tx_id
    UNION
    SELECT log_file, other, origin FROM reach JOIN links USING (log_file, tx_id)
), grouped AS (
    SELECT log_file, tx_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT log_file, tx_id, group_id, count(*) OVER (PARTITION BY log_file, group_id) AS group_size,
    key_count
FROM grouped
JOIN (SELECT log_file, tx_id, count(*) AS key_count FROM touches GROUP BY ALL)
    USING (log_file, tx_id)
