SELECT order_id, count(*) AS payments_count,
       coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_value_total,
       max(payment_installments) AS payment_installments_max,
       if(count(DISTINCT coalesce(label, 'unknown')) > 1, 'mixed', coalesce(min(label), 'unknown'))
           AS payment_type_group
FROM (SELECT DISTINCT * FROM order_payments) LEFT JOIN cleaned ON raw = payment_type
WHERE order_id IS NOT NULL
GROUP BY order_id
