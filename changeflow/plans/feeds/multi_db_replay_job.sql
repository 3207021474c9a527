SELECT msg_id, db, table_name, op, source_ts_ms, payload
FROM (
    SELECT * FROM mysql_changes WHERE op <> 'r'
    UNION ALL
    SELECT * REPLACE ('ddl' AS op) FROM mysql_statements
)
WHERE source_ts_ms >= 1673926303000 AND db IN ('cdc_test', 'school_test') AND (
    table_name IS NULL
    OR db || '.' || table_name IN ('cdc_test.user_info', 'school_test.teacher_info')
)
