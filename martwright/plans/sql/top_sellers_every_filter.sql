SELECT year, customer_state,
       row_number() OVER (PARTITION BY year, customer_state ORDER BY revenue DESC, seller_id)::INT
           AS revenue_rank,
       seller_id, revenue
FROM (
    SELECT year, customer_state, known_seller AS seller_id, sum(amount)::DOUBLE AS revenue
    FROM (SELECT *, year(bought_at)::INT AS year FROM sale)
    GROUP BY known_seller, CUBE (year, customer_state)
    HAVING (grouping(year) = 1 OR year IS NOT NULL)
        AND (grouping(customer_state) = 1 OR customer_state IS NOT NULL)
)
QUALIFY revenue_rank <= 10
