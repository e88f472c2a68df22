SELECT sum(amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_key) AS customers_count, count(DISTINCT seller_key) AS sellers_count,
       round(avg(review_score_avg)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score,
       round(avg(100 * is_late_delivery)::DECIMAL(38, 9), 2)::DOUBLE AS late_delivery_rate_pct,
       (SELECT count(*) FROM lead) AS mql_count,
       (SELECT round(avg(100 * is_converted)::DECIMAL(38, 9), 2)::DOUBLE FROM lead)
           AS conversion_rate_pct
FROM sale
