SELECT id, CASE WHEN count(c.id) = 0 THEN 'c' WHEN count(s.id) = 0 THEN 'd' ELSE 'u' END AS op,
    s.name, s.age, s.city, count(c.id) AS copy_rows
FROM user_info s FULL JOIN user_info2 c USING (id)
GROUP BY id, s.name, s.age, s.city
HAVING op <> 'u' OR copy_rows > 1
    OR bool_or((s.name, s.age, s.city) IS DISTINCT FROM (c.name, c.age, c.city))
