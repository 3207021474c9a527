SELECT msg_id, db, table_name, msg_key, changed_at AS deleted_at,
    EXISTS (
        SELECT 1 FROM mysql_changes w
        WHERE w.op <> 'd' AND w.db = d.db AND w.table_name = d.table_name
            AND w.msg_key = d.msg_key AND w.place > d.place
    ) AS recreated,
    before_json AS row_json
FROM mysql_changes d
WHERE op = 'd' AND before IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db, table_name, place ORDER BY msg_id) = 1
