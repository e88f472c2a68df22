SELECT * FROM missing_finding
