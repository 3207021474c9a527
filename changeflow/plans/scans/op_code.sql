SELECT msg_id, op FROM json_messages WHERE feed = 'mysql' AND op IN ('r', 'c', 'u', 'd')
