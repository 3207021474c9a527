SELECT id, after_strings['name'] AS name, try_cast(after_integers['age'] AS INT) AS age,
    after_strings['city'] AS city
FROM mysql_rows
WHERE db = 'cdc_test' AND table_name = 'user_info'
