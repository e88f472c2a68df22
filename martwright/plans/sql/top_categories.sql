SELECT category, count(DISTINCT order_id) AS orders_count, sum(amount)::DOUBLE AS revenue
FROM sale
WHERE year(bought_at) = 2024 AND customer_state = 'KAV'
GROUP BY ALL
ORDER BY revenue DESC, category
LIMIT 15
