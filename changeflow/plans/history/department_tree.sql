WITH RECURSIVE departments AS (
    SELECT id, after_integers['PARENT_ID'] AS parent_id
    FROM oracle_rows WHERE full_name = 'ORCL.ODS.DZ_DEPARTMENT'
), reached AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'orphan') AS status, id AS top_id, 0::BIGINT AS depth
    FROM departments
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM departments)
    UNION ALL
    SELECT d.id, status, top_id, depth + 1 FROM departments d JOIN reached r ON d.parent_id = r.id
)
SELECT id, parent_id, coalesce(status, 'loop') AS status, top_id, depth
FROM departments LEFT JOIN reached USING (id)
