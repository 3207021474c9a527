WITH jobs AS (
    SELECT job_id,
        upper(coalesce(nullif(trim(service_name, ' '), ''), 'ORCL')) AS db,
        upper(coalesce(nullif(trim(owner_name, ' '), ''), 'ods')) AS schema_name,
        upper(coalesce(
            nullif(trim(table_list, ' '), ''), 'OTHERTOODS_MAPPING,DZ_DEPARTMENT,DZ_EMPLOYEE'
        )) AS listed
    FROM capture_jobs
)
SELECT job_id, msg_id, table_name, op, payload
FROM new_oracle_changes JOIN jobs USING (db, schema_name)
WHERE table_name <> '' AND table_name IN [trim(name, ' ') FOR name IN string_split(listed, ',')]
