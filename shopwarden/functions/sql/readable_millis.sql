-- The column `millis`, unless it falls before 1970 or after 9999.
CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN millis::BIGINT END
