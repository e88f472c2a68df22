SELECT coalesce(seller_state, 'unknown') AS seller_state, state AS customer_state,
       count(DISTINCT order_id) AS orders_count, avg(freight_value) AS avg_freight,
       avg(delivery_delay_days) AS avg_delivery_days, avg(100 * is_late_delivery) AS late_rate_pct
FROM sale
GROUP BY ALL
