SELECT state AS customer_state, count(DISTINCT order_id) AS orders_count,
       round(avg(100 * is_late_delivery)::DECIMAL(38, 9), 2)::DOUBLE AS late_rate
FROM sale
WHERE is_late_delivery IS NOT NULL
GROUP BY state
HAVING orders_count >= 20
