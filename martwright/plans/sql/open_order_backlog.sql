WITH life AS (
    SELECT max(bought_at)::DATE AS bought, max(order_delivered_customer_date)::DATE AS delivered,
           max(order_estimated_delivery_date)::DATE AS promised
    FROM order_row
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING bought IS NOT NULL AND count(*) FILTER (status IN ('canceled', 'sold_out')) = 0
),
calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM life
)
SELECT calendar_day, count(*) FILTER (bought = calendar_day) AS new_orders,
       count(*) FILTER (coalesce(delivered > calendar_day, true)) AS open_orders,
       count(*) FILTER (coalesce(delivered > calendar_day, true) AND promised <= calendar_day)
           AS overdue_orders
FROM calendar JOIN life ON bought <= calendar_day
GROUP BY calendar_day
