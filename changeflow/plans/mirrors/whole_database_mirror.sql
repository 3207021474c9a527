WITH table_keys AS (
    SELECT db_name AS db, table_name, list(column_name ORDER BY column_id) AS names
    FROM source_columns WHERE is_key GROUP BY ALL
), keyed AS (
    SELECT *,
        [before_integers[n] FOR n IN names] AS old_key,
        [after_integers[n] FOR n IN names] AS new_key
    FROM mysql_changes JOIN table_keys USING (db, table_name)
), usable AS (
    SELECT * FROM keyed WHERE list_count(if(op = 'd', old_key, new_key)) = len(names)
), steps AS (
    SELECT *, old_key AS parts, 0 AS writes FROM usable WHERE op IN ('u', 'd')
    UNION ALL
    SELECT *, new_key, 1 FROM usable WHERE op <> 'd'
)
SELECT db, table_name, array_to_string(parts, '|') AS row_key, msg_id AS last_msg_id,
    len(json_keys(after))::INT AS field_count, after_json AS row_json
FROM steps
QUALIFY writes = 1 AND 1 = row_number() OVER (
    PARTITION BY db, table_name, parts ORDER BY log_order DESC, writes DESC
)
