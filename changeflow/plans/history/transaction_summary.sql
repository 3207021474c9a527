SELECT tx_id,
    count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT full_name) AS table_count,
    min(scn) AS first_scn, max(commit_scn) AS commit_scn, min(changed_at) AS started_at
FROM (SELECT DISTINCT ON (payload) * FROM oracle_changes)
WHERE op <> 'r' AND tx_id IS NOT NULL
GROUP BY tx_id
