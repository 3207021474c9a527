SELECT id - (id % 1000 + 1000) % 1000 AS range_start,
    sum(in_source)::BIGINT AS source_rows, sum(in_copy)::BIGINT AS copy_rows,
    bool_and(in_source = in_copy) AS in_sync
FROM (
    SELECT id, name, age, city, count(*) FILTER (side = 1) AS in_source,
        count(*) FILTER (side = 2) AS in_copy
    FROM (SELECT *, 1 AS side FROM user_info UNION ALL SELECT *, 2 FROM user_info2)
    GROUP BY ALL
)
GROUP BY range_start
