SELECT id, if(outside, NULL, make_timestamp(micros)::TIME::VARCHAR) AS shift_start,
    coalesce(outside, false) AS out_of_range
FROM (
    SELECT id, shift_start AS micros, shift_start NOT BETWEEN 0 AND 86399999999 AS outside
    FROM teacher_info
)
