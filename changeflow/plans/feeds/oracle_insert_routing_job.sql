SELECT 'NH_' || source_strings['table'] AS topic, coalesce(after_without_nulls, 'null') AS message,
    after_integers['ID'] AS row_id, len(json_keys(message))::INT AS field_count
FROM new_oracle_changes
WHERE db = 'ORCL' AND schema_name = 'ODS' AND is_new_row
    AND table_name IN ('OTHERTOODS_MAPPING', 'DZ_DEPARTMENT', 'DZ_EMPLOYEE')
