WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS seen FROM basket_line)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.seen AS orders_a, b.seen AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_line) / (a.seen * b.seen) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.seen, b.seen
HAVING count(*) >= 2
