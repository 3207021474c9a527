WITH images AS (
    SELECT * FROM mysql_changes WHERE after IS NOT NULL
), tables AS (
    SELECT db, table_name, count(*) AS images FROM images GROUP BY ALL
), members AS (
    SELECT db, table_name, column_name, changed_at,
        CASE
            WHEN json_type(after -> column_name) = 'VARCHAR' THEN 'string'
            WHEN json_type(after -> column_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(after -> column_name))
        END AS kind
    FROM images, unnest(json_keys(after)) AS t(column_name)
), seen AS (
    SELECT db, table_name, column_name, count(*) AS found, count(*) FILTER (kind = 'null') AS nulls,
        string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null') AS kinds,
        min(changed_at) AS first_seen, max(changed_at) AS last_seen
    FROM members GROUP BY ALL
), listed AS (
    SELECT DISTINCT db_name AS db, table_name, column_name, true AS is_listed FROM source_columns
)
SELECT db, table_name, column_name, images, coalesce(found, 0) AS present,
    coalesce(nulls, 0) AS null_values, coalesce(kinds, '') AS json_types, first_seen, last_seen,
    CASE
        WHEN is_listed IS NULL THEN 'unlisted'
        WHEN present = 0 THEN 'never_seen'
        WHEN present < images THEN 'sometimes_missing'
        WHEN json_types LIKE '%,%' THEN 'mixed_types'
        ELSE 'ok'
    END AS status
FROM seen FULL JOIN listed USING (db, table_name, column_name) JOIN tables USING (db, table_name)
