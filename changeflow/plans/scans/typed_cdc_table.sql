SELECT msg_id, op, log_file, log_pos, log_row,
    before_integers['id'] AS before_id, before_strings['name'] AS before_name,
    try_cast(before_integers['age'] AS INT) AS before_age, before_strings['city'] AS before_city,
    after_integers['id'] AS after_id, after_strings['name'] AS after_name,
    try_cast(after_integers['age'] AS INT) AS after_age, after_strings['city'] AS after_city,
    list_count([before_id, before_age, after_id, after_age])
        + list_count([before_name, before_city, after_name, after_city])
        < len([
            k FOR k IN list_concat(json_keys(before_without_nulls), json_keys(after_without_nulls))
            IF k IN ('id', 'name', 'age', 'city')
        ]) AS mistyped
FROM mysql_changes
WHERE db = 'cdc_test' AND table_name = 'user_info' AND if(op = 'd', before_id, after_id) IS NOT NULL
