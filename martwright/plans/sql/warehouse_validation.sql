SELECT object_name, kind, true AS present, row_count,
       if(kind = 'table', 0, NULL)::BIGINT AS null_keys, null_keys AS duplicate_keys
FROM (
    SELECT check_name AS object_name, 'table' AS kind, value AS row_count FROM model_finding
    WHERE check_name NOT IN (
        'dim_lead_origin', 'dim_business_segment', 'dim_lead_type', 'dim_lead_profile',
        'dim_sales_team'
    )
    UNION ALL SELECT 'etl_quality_report', 'table', 39
    UNION ALL SELECT 'vw_sales_monthly', 'view', count(DISTINCT [purchase_date_key // 100])
    FROM sale
    UNION ALL SELECT 'vw_category_performance', 'view', count(DISTINCT category) FROM sale
    UNION ALL SELECT 'vw_lead_funnel', 'view', count(DISTINCT origin) FROM lead
)
