SELECT feed, msg_id,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN payload = '' THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN ddl IS NOT NULL THEN 'schema_change'
        WHEN json_keys(doc) = ['ts_ms'] THEN 'heartbeat'
        WHEN op IN ('r', 'c', 'u', 'd') THEN 'bad_source'
        ELSE 'bad_op'
    END AS reason,
    payload
FROM json_messages
ANTI JOIN mysql_changes USING (feed, msg_id)
ANTI JOIN oracle_changes USING (feed, msg_id)
