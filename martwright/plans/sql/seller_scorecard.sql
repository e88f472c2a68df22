SELECT seller_id, seller_state, count(DISTINCT order_id) AS orders_count,
       sum(amount)::DOUBLE AS revenue, rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank,
       avg(review_score_avg) AS avg_review_score, avg(100 * is_late_delivery) AS late_rate_pct,
       avg(100 * (order_delivered_carrier_date > shipping_limit_date)::INT) AS missed_limit_pct
FROM sale
WHERE seller_id IS NOT NULL
GROUP BY seller_id, seller_state
