-- Each record as a removal of its old id followed by an upsert of its new row.
SELECT *, place || [record_id, 0] AS step, true AS removes,
    before_id AS id, before_name AS name, before_age AS age, before_city AS city
FROM user_records WHERE op IN ('u', 'd') AND before_id IS NOT NULL
UNION ALL
SELECT *, place || [record_id, 1], false, after_id, after_name, after_age, after_city
FROM user_records WHERE op <> 'd'
