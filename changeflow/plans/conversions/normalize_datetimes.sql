SELECT id, replace(hired_at::VARCHAR, ' ', 'T') AS hired_at FROM teacher_info
