SELECT year(bought_at)::INT AS year, month(bought_at)::INT AS month,
       coalesce(strftime(bought_at, '%Y-%m'), '0000-00') AS year_month,
       count(DISTINCT order_id) AS orders_count, sum(amount)::DOUBLE AS revenue,
       round(avg(review_score_avg)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score,
       round(avg(delivery_delay_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_delivery_days,
       round(avg(100 * is_late_delivery)::DECIMAL(38, 9), 2)::DOUBLE AS late_delivery_rate_pct
FROM sale
GROUP BY ALL
