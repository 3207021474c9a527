SELECT msg_id, db, schema_name, table_name, op, commit_scn, scn, tx_id, changed_at,
    before IS NOT NULL AS has_before, after IS NOT NULL AS has_after, before_json, after_json
FROM oracle_changes
