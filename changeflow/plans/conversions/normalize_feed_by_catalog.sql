WITH typed AS (
    SELECT msg_id, db, c.table_name, column_name, upper(type_name) AS sql_type,
        after_integers[column_name] AS number, after_strings[column_name] AS content
    FROM mysql_changes c JOIN source_columns s ON s.db_name = c.db AND s.table_name = c.table_name
    WHERE sql_type IN ('DATE', 'TIME', 'DATETIME', 'TIMESTAMP')
        AND json_type(after -> column_name) <> 'NULL'
)
SELECT msg_id, db, table_name, column_name, sql_type,
    CASE
        WHEN sql_type = 'DATE' THEN strftime(DATE '1970-01-01' + number::INT, '%Y-%m-%d')
        WHEN sql_type = 'TIME' AND number BETWEEN 0 AND 86399999999
            THEN strftime(make_timestamp(number), '%H:%M:%S')
        WHEN sql_type = 'DATETIME' THEN strftime(epoch_ms(number), '%Y-%m-%d %H:%M:%S')
        WHEN sql_type = 'TIMESTAMP' AND regexp_full_match(content, '.{19}(\.[0-9]+)?Z')
            THEN strftime(
                try_strptime(content[:19], '%Y-%m-%dT%H:%M:%S') + INTERVAL 8 HOUR,
                '%Y-%m-%d %H:%M:%S'
            )
    END AS value_text
FROM typed
