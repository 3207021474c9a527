SELECT *
FROM mysql_events
WHERE ddl IS NOT NULL
    AND coalesce(json_type(source -> 'table'), 'NULL') IN ('VARCHAR', 'NULL')
    AND msg_id NOT IN (SELECT msg_id FROM mysql_changes)
