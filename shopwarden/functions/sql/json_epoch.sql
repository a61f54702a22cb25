-- The JSON column `time_value`, if it is a number or a string of digits.
CASE WHEN json_type(time_value) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       OR regexp_full_match(time_value ->> '$', '[0-9]+')
     THEN trunc((time_value ->> '$')::DOUBLE) END
