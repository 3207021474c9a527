SELECT msg_id, db, table_name, op, payload
FROM mysql_changes
WHERE regexp_full_match(db, 'cdc_test|school_test|shop_[0-9]+') AND regexp_full_match(
    db || '.' || table_name,
    'cdc_test\..*|school_test\.teacher_info|.*\.order_info_[0-9]+|cdc_test2\.user_info'
)
