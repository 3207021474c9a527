-- Leaves out the message itself, whose member order and spacing are free.
WITH listed AS (
    SELECT * FROM source_columns
    QUALIFY column_id = min(column_id) OVER (PARTITION BY db_name, table_name, column_name)
), images AS (
    SELECT msg_id, db, table_name, 'before' AS image, before AS content,
        before_integers AS integers, before_strings AS strings
    FROM mysql_changes
    UNION ALL
    SELECT msg_id, db, table_name, 'after', after, after_integers, after_strings FROM mysql_changes
), members AS (
    SELECT msg_id, image, column_id, upper(type_name) AS sql_type,
        json_type(content -> member) = 'NULL' AS was_null,
        CASE
            WHEN sql_type = 'DATE'
                THEN strftime(DATE '1970-01-01' + integers[member]::INT, '%Y-%m-%d')
            WHEN sql_type = 'TIME' AND integers[member] BETWEEN 0 AND 86399999999
                THEN strftime(make_timestamp(integers[member]), '%H:%M:%S')
            WHEN sql_type = 'DATETIME' THEN strftime(epoch_ms(integers[member]), '%Y-%m-%d %H:%M:%S')
            WHEN sql_type = 'TIMESTAMP' AND regexp_full_match(strings[member], '.{19}(\.[0-9]+)?Z')
                THEN strftime(
                    try_strptime(strings[member][:19], '%Y-%m-%dT%H:%M:%S') + INTERVAL 8 HOUR,
                    '%Y-%m-%d %H:%M:%S'
                )
        END AS converted
    FROM (SELECT *, unnest(json_keys(content)) AS member FROM images) m
    LEFT JOIN listed l ON (l.db_name, l.table_name, l.column_name) = (m.db, m.table_name, m.member)
), summed AS (
    SELECT msg_id,
        string_agg(converted, '|' ORDER BY column_id) FILTER (image = 'before') AS before_times,
        string_agg(converted, '|' ORDER BY column_id) FILTER (image = 'after') AS after_times,
        count(*) FILTER (
            was_null OR (sql_type IN ('DATE', 'TIME', 'DATETIME', 'TIMESTAMP') AND converted IS NULL)
        ) AS null_fields
    FROM members
    GROUP BY msg_id
)
SELECT db, table_name, op, coalesce(before_times, '') AS before_times,
    coalesce(after_times, '') AS after_times, coalesce(null_fields, 0)::INT AS null_fields
FROM mysql_changes LEFT JOIN summed USING (msg_id)
