NOT handled AND violation_level IN ('CRITICAL', 'HIGH', 'MEDIUM')
