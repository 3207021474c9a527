SELECT id, name, age, city FROM steps_from_snapshot
WHERE op IS DISTINCT FROM 'd'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1 AND NOT removes
