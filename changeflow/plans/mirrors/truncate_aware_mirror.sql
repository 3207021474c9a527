SELECT id, after_strings['name'] AS name, try_cast(after_integers['age'] AS INT) AS age,
    after_strings['city'] AS city
FROM mysql_rows r
WHERE db = 'cdc_test' AND table_name = 'user_info_bak' AND NOT EXISTS (
    SELECT 1 FROM mysql_statements s
    WHERE s.db = r.db AND s.table_name = r.table_name AND s.log_order > r.log_order
        AND regexp_matches(s.ddl, '^[[:space:]]*truncate', 'i')
)
