SELECT [0] AS step, false AS removes, * FROM user_info
UNION ALL BY NAME
SELECT * FROM user_steps WHERE log_file >= 999700
