SELECT compact_message AS message, pieces[2] AS db, pieces[3] AS table_name, op,
    len(json_keys(before_json))::INT AS before_fields,
    len(json_keys(after_json))::INT AS after_fields,
    before_id, before_name, before_age, before_city, after_id, after_name, after_age, after_city
FROM user_images
WHERE log_file >= 999700 AND len(pieces) >= 3
