SELECT id, after_strings['NAME'] AS name, after_integers['DEPT_ID'] AS dept_id,
    after_integers['SALARY'] AS salary, after_integers['HIRED_AT'] AS hired_at_ms,
    after_strings['NOTE'] AS note
FROM oracle_rows
WHERE full_name = 'ORCL.ODS.DZ_EMPLOYEE'
