SELECT order_purchase_timestamp::DATE AS purchase_day, count(*) AS rows_count,
       count(*) - count(DISTINCT [order_id]) AS duplicated_order_ids,
       count(*) - count(order_delivered_customer_date) AS missing_delivery_dates
FROM market_orders
GROUP BY ALL
