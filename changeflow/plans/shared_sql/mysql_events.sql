-- MySQL messages whose source names a database, a position and a time.
SELECT *,
    source_strings['db'] AS db,
    source_strings['table'] AS table_name,
    try_cast(regexp_extract(source_strings['file'], '\.([0-9]{1,9})$', 1) AS INT) AS log_file,
    source_integers['pos'] AS log_pos,
    source_integers['row'] AS log_row,
    source_integers['ts_ms'] AS source_ts_ms,
    timezone('UTC', epoch_ms(source_ts_ms)) AS changed_at,
    [log_file, log_pos, log_row] AS place,
    [log_file, log_pos, log_row, msg_id] AS log_order
FROM json_messages
WHERE feed = 'mysql' AND db IS NOT NULL AND source_ts_ms IS NOT NULL AND list_count(place) = 3
