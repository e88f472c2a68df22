-- Without order_item_key, whose numbers may fall on the rows in any order.
SELECT order_id, order_item_id, customer_key, seller_key, product_key, category_key,
       payment_type_key, order_status_key, purchase_date_key,
       strftime(order_approved_at, '%Y%m%d')::INT AS approved_date_key,
       strftime(order_delivered_carrier_date, '%Y%m%d')::INT AS delivered_carrier_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivered_customer_date_key,
       strftime(order_estimated_delivery_date, '%Y%m%d')::INT AS estimated_delivery_date_key,
       strftime(shipping_limit_date, '%Y%m%d')::INT AS shipping_limit_date_key,
       price, freight_value, item_total_value, payment_value_total, allocated_payment_value,
       payment_installments_max, payment_method_count, review_score_avg, review_score_min,
       review_score_max, review_count, delivery_delay_days, delivery_difference_days,
       is_late_delivery, approval_delay_hours
FROM allocated_sale
LEFT JOIN keyed_payment_type ON payment_type = payment_type_group
LEFT JOIN keyed_status k ON k.order_status IS NOT DISTINCT FROM status
