SELECT record_id, id, CASE WHEN old_row IS NULL THEN 'c' WHEN removes THEN 'd' ELSE 'u' END AS op,
    old_row.name AS before_name, old_row.age AS before_age, old_row.city AS before_city,
    name AS after_name, age AS after_age, city AS after_city
FROM user_transitions
WHERE record_id IS NOT NULL AND old_row IS DISTINCT FROM new_row
