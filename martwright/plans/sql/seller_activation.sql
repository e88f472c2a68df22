WITH won AS (
    SELECT seller_id, min(won_date) AS won_at,
           max(declared_monthly_revenue) AS declared_monthly_revenue
    FROM closed_deals GROUP BY seller_id
)
SELECT won.seller_id, won_at, declared_monthly_revenue, min(bought_at) AS first_sale_at,
       epoch(min(bought_at) - won_at) / 86400 AS days_to_first_sale,
       coalesce(sum(amount) FILTER (bought_at < won_at + INTERVAL 90 DAY), 0)::DOUBLE AS revenue_90d
FROM won
LEFT JOIN sale ON sale.seller_id = won.seller_id AND bought_at >= won_at
WHERE won.seller_id IS NOT NULL AND won_at IS NOT NULL
GROUP BY won.seller_id, won_at, declared_monthly_revenue
