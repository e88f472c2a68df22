SELECT known_seller AS seller_id, sum(amount)::DOUBLE AS revenue
FROM sale
GROUP BY known_seller
ORDER BY revenue DESC, known_seller
LIMIT 10
