-- The column `ts`, in seconds or milliseconds, as readable epoch milliseconds.
CASE WHEN trunc(ts) BETWEEN 0 AND 9999999999 THEN trunc(ts)::BIGINT * 1000
     WHEN trunc(ts) BETWEEN 10000000000 AND 253402300799999 THEN trunc(ts)::BIGINT END
