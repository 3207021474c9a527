SELECT e.id AS employee_id, e.after_strings['NAME'] AS employee_name,
    e.after_integers['SALARY'] AS salary, e.after_integers['DEPT_ID'] AS dept_id,
    d.id IS NOT NULL AS dept_found, d.after_strings['NAME'] AS dept_name
FROM oracle_rows e
LEFT JOIN oracle_rows d
    ON d.full_name = 'ORCL.ODS.DZ_DEPARTMENT' AND d.id = e.after_integers['DEPT_ID']
WHERE e.full_name = 'ORCL.ODS.DZ_EMPLOYEE'
