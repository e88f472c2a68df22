SELECT sum(amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT seller_key) AS sellers_count,
       round(avg(payment_value_total)::DECIMAL(38, 9), 2)::DOUBLE AS avg_payment
FROM sale
