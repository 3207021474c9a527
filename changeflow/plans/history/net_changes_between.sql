WITH states AS (
    SELECT ending, id, name, age, city
    FROM (VALUES (999900), (1000100)) AS ends(ending)
    JOIN steps_from_snapshot ON coalesce(log_file, 0) < ending
    QUALIFY row_number() OVER (PARTITION BY ending, id ORDER BY step DESC) = 1 AND NOT removes
)
SELECT id, CASE WHEN o.ending IS NULL THEN 'c' WHEN n.ending IS NULL THEN 'd' ELSE 'u' END AS op,
    o.name AS before_name, o.age AS before_age, o.city AS before_city,
    n.name AS after_name, n.age AS after_age, n.city AS after_city
FROM (SELECT * FROM states WHERE ending = 999900) o
FULL JOIN (SELECT * FROM states WHERE ending = 1000100) n USING (id)
WHERE op <> 'u' OR (o.name, o.age, o.city) IS DISTINCT FROM (n.name, n.age, n.city)
