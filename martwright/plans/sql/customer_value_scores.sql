SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT customer_unique_id, max(bought_at) AS last_purchase_at,
           count(DISTINCT order_id) AS orders_count, sum(amount)::DOUBLE AS revenue
    FROM sale
    WHERE customer_unique_id IS NOT NULL AND bought_at IS NOT NULL
    GROUP BY ALL
)
