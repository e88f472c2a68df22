SELECT order_id, order_item_id, purchase_date_key, amount::DECIMAL(19, 2) AS item_total_value
FROM sale
WHERE year(bought_at) = 2024 AND customer_state = 'KAV'
