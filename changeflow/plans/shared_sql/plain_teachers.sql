-- Snapshot rows and change images of teacher_info in plain types.
WITH images AS (
    SELECT id AS teacher_id, 'snapshot' AS image, * EXCLUDE (id) FROM teacher_info
    UNION ALL BY NAME
    SELECT teacher_id, op, log_file, log_pos, log_row, image, unnest(content)
    FROM teacher_changes, (VALUES ('before', before_row), ('after', after_row)) AS t(image, content)
    WHERE op IN ('r', 'c', 'u', 'd') AND content IS NOT NULL
)
SELECT * REPLACE (
    strftime(born_on, '%Y-%m-%d') AS born_on,
    strftime(DATE '1970-01-01' + contract_end, '%Y-%m-%d') AS contract_end,
    CASE WHEN shift_start BETWEEN 0 AND 86399999999
        THEN strftime(make_timestamp(shift_start), '%H:%M:%S') END AS shift_start,
    strftime(hired_at, '%Y-%m-%d %H:%M:%S') AS hired_at,
    strftime(timezone('UTC', updated_at) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS updated_at,
    salary::VARCHAR::DOUBLE AS salary,
    fund_units::VARCHAR::DOUBLE AS fund_units,
    try_cast(card_no AS UBIGINT)::BIT::BIGINT AS card_no
)
FROM images
