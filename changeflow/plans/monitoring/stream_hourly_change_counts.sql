SELECT db, table_name, timezone('UTC', date_trunc('hour', epoch_ms(source_ts_ms))) AS hour_start,
    count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM mysql_changes
GROUP BY ALL
