SELECT record_id, before_json::VARCHAR AS before_json, after_json::VARCHAR AS after_json
FROM user_images
WHERE record_id IS NOT NULL
