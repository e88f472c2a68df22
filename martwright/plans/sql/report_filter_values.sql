SELECT *
FROM (
    SELECT 'purchase_year' AS filter_name, year(bought_at)::VARCHAR AS filter_value FROM sale
    UNION SELECT 'ordering_state', customer_state FROM sale
    UNION SELECT 'customer_state', customer_state FROM first_customer
    UNION SELECT 'lead_origin', origin FROM lead
)
WHERE filter_value IS NOT NULL
