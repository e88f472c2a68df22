SELECT order_id, purchase_date_key, delivery_delay_days, delivery_difference_days,
       is_late_delivery, approval_delay_hours
FROM order_row
