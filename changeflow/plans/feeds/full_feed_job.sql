-- Leaves out the message itself, which holds the time of processing.
SELECT op, 'mysql-bin.' || log_file AS source_file, coalesce(log_pos, 0) AS source_pos,
    coalesce(log_row, 0) AS source_row, coalesce(changed_ms, 0) AS source_ts_ms,
    before_json <> '{}' AS has_before, after_json <> '{}' AS has_after,
    before_id, before_name, before_age, before_city, after_id, after_name, after_age, after_city
FROM user_images
WHERE log_file >= 999700
