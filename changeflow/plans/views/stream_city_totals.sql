SELECT city, count(*) AS users, sum(age)::BIGINT AS age_sum, min(age) AS age_min,
    max(age) AS age_max, age_sum / count(age) AS age_avg
FROM current_users
GROUP BY city
