WITH gaps AS (
    SELECT full_name, arrived_at,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER by_time > 1800000000 AS after_gap
    FROM oracle_changes
    WINDOW by_time AS (PARTITION BY full_name ORDER BY arrived_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY full_name ORDER BY arrived_at) AS span
    FROM gaps
)
SELECT full_name AS table_name, min(arrived_at) AS span_start, max(arrived_at) AS span_end,
    count(*) AS messages
FROM numbered
GROUP BY full_name, span
