WITH effective AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY step) AS valid_to
    FROM user_transitions
    WHERE old_row IS DISTINCT FROM new_row
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY step) AS version_no, name, age, city,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM effective
WHERE NOT removes
