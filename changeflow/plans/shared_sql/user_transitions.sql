-- Each id's replayed values before and after each distinct record; null where it is absent.
SELECT *, lag(new_row) OVER (PARTITION BY id ORDER BY step) AS old_row
FROM (
    SELECT *, if(removes, NULL, {'name': name, 'age': age, 'city': city}) AS new_row
    FROM (
        SELECT [0] AS step, false AS removes, * FROM user_info
        UNION ALL BY NAME
        SELECT * FROM user_entries WHERE log_file >= 999700
    )
)
