SELECT id, row_number() OVER (PARTITION BY id ORDER BY place) AS seq, removes AS is_tombstone,
    name, age, city
FROM user_entries
