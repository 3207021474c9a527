SELECT id, log_file, log_pos, log_row, removes AS is_tombstone, name, age, city
FROM user_entries
QUALIFY log_file >= 1000300 OR (
    row_number() OVER (PARTITION BY id, log_file >= 1000300 ORDER BY place DESC) = 1
    AND NOT (removes AND log_file < 1000000)
)
