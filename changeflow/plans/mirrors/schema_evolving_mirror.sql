SELECT id, after_strings['name'] AS name, after_strings['room'] AS room,
    try_cast((after -> 'salary')::VARCHAR AS DOUBLE) AS salary, after_strings['email'] AS email
FROM mysql_rows
WHERE db = 'school_test' AND table_name = 'teacher_info'
