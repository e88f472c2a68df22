SELECT seller_id, purchase_day, orders_count, total::DOUBLE AS revenue,
       sum(total) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS revenue_7d,
       sum(total) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING)::DOUBLE AS revenue_28d
FROM (
    SELECT seller_id, bought_at::DATE AS purchase_day, count(DISTINCT order_id) AS orders_count,
           sum(amount) AS total
    FROM sale
    WHERE seller_id IS NOT NULL AND bought_at IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY seller_id ORDER BY purchase_day)
