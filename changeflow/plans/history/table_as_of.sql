SELECT id, name, age, city FROM steps_from_snapshot
WHERE record_id IS NULL OR epoch_ms(changed_at) < 1673926303000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1 AND NOT removes
