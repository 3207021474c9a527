SELECT c.msg_id, c.db, c.table_name, count(DISTINCT s.place) AS schema_version,
    first(s.msg_id ORDER BY s.place DESC, s.msg_id) AS ddl_msg_id
FROM mysql_changes c
LEFT JOIN mysql_statements s ON s.db = c.db AND s.table_name = c.table_name AND s.place < c.place
GROUP BY ALL
