SELECT category, count(DISTINCT order_id) AS orders_count,
       round(avg(review_score_avg)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score
FROM sale
WHERE review_score_avg IS NOT NULL
GROUP BY category
HAVING orders_count >= 20
ORDER BY avg_review_score, category
LIMIT 15
