SELECT * FROM mysql_events WHERE op IN ('r', 'c', 'u', 'd') AND table_name IS NOT NULL
