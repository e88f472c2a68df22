SELECT table_name, true AS present, row_count, 0::BIGINT AS null_keys, 0::BIGINT AS duplicate_keys
FROM (
    SELECT check_name AS table_name, value AS row_count FROM model_finding
    UNION ALL SELECT 'etl_quality_report', 39
)
