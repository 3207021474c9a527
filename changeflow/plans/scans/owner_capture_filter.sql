SELECT msg_id, schema_name, table_name, op, payload
FROM oracle_changes
WHERE db = 'ORCL' AND schema_name = 'ODS'
    AND table_name IN ('OTHERTOODS_MAPPING', 'DZ_DEPARTMENT', 'DZ_EMPLOYEE')
