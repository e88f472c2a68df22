SELECT order_id, issue, count(*) AS row_count
FROM (
    SELECT order_id, 'approved_before_purchase' AS issue FROM order_row
    WHERE order_approved_at < bought_at
    UNION ALL SELECT order_id, 'carrier_before_purchase' FROM order_row
    WHERE order_delivered_carrier_date < bought_at
    UNION ALL SELECT order_id, 'delivered_before_purchase' FROM order_row
    WHERE order_delivered_customer_date < bought_at
    UNION ALL SELECT order_id, 'delivered_before_carrier' FROM order_row
    WHERE order_delivered_customer_date < order_delivered_carrier_date
    UNION ALL SELECT order_id, 'delivered_without_date' FROM order_row
    WHERE status = 'delivered' AND order_delivered_customer_date IS NULL
)
GROUP BY ALL
