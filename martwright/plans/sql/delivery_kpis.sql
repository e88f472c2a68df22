SELECT round(avg(review_score_avg)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score,
       round(avg(delivery_delay_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_delivery_days,
       round(avg(100 * is_late_delivery)::DECIMAL(38, 9), 2)::DOUBLE AS late_rate,
       count(DISTINCT order_id) AS orders_count
FROM sale
WHERE is_late_delivery IS NOT NULL
