SELECT 'orders_without_payment' AS check_name, count(DISTINCT order_id) AS value
FROM sale ANTI JOIN order_payments USING (order_id)
UNION ALL
SELECT 'orders_without_review', count(DISTINCT order_id)
FROM sale ANTI JOIN order_reviews USING (order_id)
UNION ALL
SELECT 'products_without_category', count(*) FROM keyed_product WHERE category_key IS NULL
UNION ALL
SELECT 'converted_leads_without_seller_key', count(*)
FROM lead WHERE is_converted = 1 AND seller_id IS NULL
