SELECT *,
    upper(source_strings['db']) AS db,
    upper(source_strings['schema']) AS schema_name,
    upper(source_strings['table']) AS table_name,
    db || '.' || schema_name || '.' || table_name AS full_name,
    try_cast(regexp_extract(source_strings['scn'], '^[0-9]{1,18}$') AS BIGINT) AS scn,
    coalesce(
        try_cast(regexp_extract(source_strings['commit_scn'], '^[0-9]{1,18}$') AS BIGINT), scn
    ) AS commit_scn,
    source_strings['txId'] AS tx_id,
    timezone('UTC', epoch_ms(source_integers['ts_ms'])) AS changed_at,
    [commit_scn, scn, msg_id] AS log_order,
    coalesce(len(json_keys(before)), 0) = 0 AS is_new_row
FROM json_messages
WHERE feed = 'oracle' AND op IN ('r', 'c', 'u', 'd')
    AND full_name IS NOT NULL AND scn IS NOT NULL AND changed_at IS NOT NULL
