SELECT record_id, compact_message AS message
FROM user_images
WHERE record_id IS NOT NULL AND len(pieces) >= 3
