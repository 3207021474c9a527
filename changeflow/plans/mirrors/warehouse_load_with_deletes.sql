SELECT id, name, age, city, removes::INT AS delete_sign FROM steps_from_snapshot
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1
