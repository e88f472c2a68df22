SELECT coalesce(payment_type_group, 'unknown') AS payment_type,
       count(DISTINCT order_id) AS orders_count
FROM sale
GROUP BY ALL
