SELECT year(bought_at)::INT AS year, quarter(bought_at)::INT AS quarter,
       coalesce(seller_state, 'unknown') AS seller_state, count(DISTINCT order_id) AS orders_count,
       sum(amount)::DOUBLE AS revenue, avg(approval_delay_hours) AS avg_approval_hours
FROM sale
WHERE status = 'delivered'
GROUP BY ALL
