SELECT product_id, total::DOUBLE AS revenue, row_number() OVER ranked AS revenue_rank,
       sum(total) OVER ranked::DOUBLE AS cumulative_revenue,
       CASE
           WHEN sum(total) OVER ranked - total < 0.80 * sum(total) OVER () THEN 'A'
           WHEN sum(total) OVER ranked - total < 0.95 * sum(total) OVER () THEN 'B'
           ELSE 'C'
       END AS revenue_class
FROM (SELECT product_id, sum(amount) AS total FROM sale WHERE product_id IS NOT NULL GROUP BY ALL)
WINDOW ranked AS (ORDER BY total DESC, product_id)
