SELECT msg_id, op, commit_scn, scn, payload
FROM new_oracle_changes
WHERE full_name = 'ORCL.ODS.DZ_DEPARTMENT'
