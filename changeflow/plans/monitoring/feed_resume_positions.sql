SELECT db, table_name,
    max(place)[1]::INT AS log_file, max(place)[2] AS log_pos, max(place)[3] AS log_row,
    count(*) AS messages, max(changed_at) AS newest_change_at, max(arrived_at) AS last_arrived_at,
    max(max(source_ts_ms)) OVER () - max(source_ts_ms) AS behind_ms
FROM mysql_changes
GROUP BY db, table_name
