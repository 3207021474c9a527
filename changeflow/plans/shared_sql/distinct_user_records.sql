SELECT * FROM user_records QUALIFY row_number() OVER (PARTITION BY place ORDER BY record_id) = 1
