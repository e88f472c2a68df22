SELECT DISTINCT order_id, review_id, review_score
FROM market_orders JOIN order_reviews USING (order_id)
WHERE order_delivered_customer_date > order_estimated_delivery_date AND review_score <= 2
