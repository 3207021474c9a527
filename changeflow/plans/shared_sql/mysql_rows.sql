-- For each table and id, the upsert that nothing later removed or replaced.
WITH keyed AS (
    SELECT *, before_integers['id'] AS old_id, after_integers['id'] AS id
    FROM mysql_changes
    WHERE if(op = 'd', old_id, id) IS NOT NULL
), written AS (
    SELECT * FROM keyed WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY db, table_name, id ORDER BY log_order DESC) = 1
)
SELECT * FROM written w
WHERE NOT EXISTS (
    SELECT 1 FROM keyed k
    WHERE k.op IN ('u', 'd') AND k.db = w.db AND k.table_name = w.table_name
        AND k.old_id = w.id AND k.log_order > w.log_order
)
