SELECT state AS customer_state, count(DISTINCT order_id) AS orders_count,
       round(avg(delivery_delay_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_delivery_days
FROM sale
WHERE delivery_delay_days IS NOT NULL
GROUP BY state
HAVING orders_count >= 20
