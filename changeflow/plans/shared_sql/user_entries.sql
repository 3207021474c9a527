-- What each distinct record leaves of each id that it touches; a tombstone has no values.
SELECT * REPLACE (
    if(removes, NULL, name) AS name, if(removes, NULL, age) AS age, if(removes, NULL, city) AS city
)
FROM user_steps
WHERE record_id IN (SELECT record_id FROM distinct_user_records)
QUALIFY row_number() OVER (PARTITION BY record_id, id ORDER BY step DESC) = 1
