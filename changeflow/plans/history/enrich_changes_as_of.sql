WITH employees AS (
    SELECT msg_id, commit_scn, after_integers['ID'] AS employee_id,
        after_integers['DEPT_ID'] AS dept_id
    FROM oracle_changes
    WHERE full_name = 'ORCL.ODS.DZ_EMPLOYEE' AND op <> 'd' AND employee_id IS NOT NULL
), steps AS (
    SELECT commit_scn, log_order, writes, if(writes, after_integers, before_integers)['ID'] AS id,
        if(writes, after_strings['NAME'], NULL) AS name
    FROM oracle_changes JOIN (VALUES (false), (true)) AS sides(writes)
        ON if(writes, op <> 'd', op IN ('u', 'd'))
    WHERE full_name = 'ORCL.ODS.DZ_DEPARTMENT'
)
SELECT e.*, coalesce(writes, false) AS dept_found, name AS dept_name
FROM employees e LEFT JOIN steps s ON s.id = e.dept_id AND s.commit_scn <= e.commit_scn
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY log_order DESC, writes DESC) = 1
