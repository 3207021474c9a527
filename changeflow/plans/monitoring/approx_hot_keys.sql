SELECT subject_id AS id, count(*) AS estimated_changes,
    (SELECT count(*) FROM user_records) AS total_changes
FROM user_records
GROUP BY subject_id
HAVING estimated_changes > 0.002 * total_changes
