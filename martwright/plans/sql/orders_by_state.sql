SELECT state AS customer_state, count(DISTINCT order_id) AS orders_count FROM sale GROUP BY state
