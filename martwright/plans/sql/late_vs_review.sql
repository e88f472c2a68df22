SELECT if(is_late_delivery = 1, 'En retard', 'À temps / en avance') AS delivery_status,
       count(DISTINCT order_id) AS orders_count,
       round(avg(review_score_avg)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score
FROM sale
WHERE is_late_delivery IS NOT NULL
GROUP BY ALL
