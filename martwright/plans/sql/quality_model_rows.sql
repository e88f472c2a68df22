SELECT * FROM model_finding
