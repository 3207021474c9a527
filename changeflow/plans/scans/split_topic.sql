SELECT record_id, topic, pieces[2] AS db, pieces[3] AS table_name
FROM user_images
WHERE record_id IS NOT NULL AND len(pieces) >= 3
