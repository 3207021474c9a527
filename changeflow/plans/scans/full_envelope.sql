SELECT record_id, to_json({
    'before': if(before_json = '{}', NULL, before),
    'after': if(after_json = '{}', NULL, after),
    'source': {
        'db': 'cdc_test', 'table': 'user_info', 'file': 'mysql-bin.' || log_file,
        'pos': log_pos, 'row': log_row, 'ts_ms': changed_ms
    },
    'op': op,
    'ts_ms': arrived_ms
})::VARCHAR AS message
FROM user_images
WHERE record_id IS NOT NULL
