SELECT day::DATE AS snapshot_date, id, name, age, city
FROM generate_series(DATE '2023-01-06', DATE '2023-01-29', INTERVAL 1 DAY) AS days(day)
JOIN steps_from_snapshot ON coalesce(timezone('UTC', changed_at)::DATE, DATE '2000-01-01') <= day
QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY step DESC) = 1 AND NOT removes
