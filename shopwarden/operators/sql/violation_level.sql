CASE WHEN p0_count > 0 THEN 'CRITICAL' WHEN p1_count > 1 THEN 'HIGH'
     WHEN p1_count > 0 OR p2_count > 2 THEN 'MEDIUM' WHEN p2_count > 0 THEN 'LOW' END
