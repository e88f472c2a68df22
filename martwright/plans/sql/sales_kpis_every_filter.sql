SELECT year, customer_state, sum(amount)::DOUBLE AS revenue,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT seller_key) AS sellers_count,
       round(avg(payment_value_total)::DECIMAL(38, 9), 2)::DOUBLE AS avg_payment
FROM (SELECT *, year(bought_at)::INT AS year FROM sale)
GROUP BY CUBE (year, customer_state)
HAVING count(*) > 0
    AND (grouping(year) = 1 OR year IS NOT NULL)
    AND (grouping(customer_state) = 1 OR customer_state IS NOT NULL)
