SELECT coalesce(strftime(bought_at, '%Y-%m'), '0000-00') AS year_month, state AS customer_state,
       count(*) AS items_count, sum(amount)::DOUBLE AS revenue
FROM sale
GROUP BY ALL
