SELECT order_id, items_total, payment_value_total AS payments_total,
       (payment_value_total - items_total)::DECIMAL(28, 2) AS difference,
       CASE
           WHEN items_total IS NULL THEN 'no_items'
           WHEN payment_value_total IS NULL THEN 'no_payment'
           WHEN payment_value_total = items_total THEN 'matched'
           WHEN payment_value_total > items_total THEN 'overpaid'
           ELSE 'underpaid'
       END AS verdict
FROM (
    SELECT order_id,
           (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(28, 2)
               AS items_total
    FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
FULL JOIN paid USING (order_id)
