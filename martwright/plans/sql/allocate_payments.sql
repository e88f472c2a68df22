SELECT order_id, order_item_id, product_id, item_total_value, payment_value_total,
       allocated_payment_value
FROM allocated_sale
