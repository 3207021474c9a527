SELECT sink, destination, count(*) AS messages, sum(strlen(payload))::BIGINT AS payload_bytes,
    min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM (
    SELECT 'archive' AS sink, full_name AS destination, msg_id, payload FROM oracle_changes
    UNION ALL
    SELECT 'topics', 'NH_' || source_strings['table'], msg_id, payload FROM oracle_changes
    WHERE db = 'ORCL' AND schema_name = 'ODS' AND is_new_row
    UNION ALL
    SELECT 'quarantine', 'rejects', msg_id, payload FROM oracle_feed
    WHERE payload <> '' AND msg_id NOT IN (SELECT msg_id FROM oracle_changes)
)
GROUP BY ALL
