WITH worth AS (
    SELECT order_id AS id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS total
    FROM order_items GROUP BY 1
), order_copies AS (SELECT order_id AS id, count(*) AS copies FROM market_orders GROUP BY 1),
per_id AS (
    SELECT 'revenue' AS measure, id, total, copies, NULL AS lost
    FROM worth LEFT JOIN order_copies USING (id)
    UNION ALL
    SELECT 'payments', id, paid.total, sign(copies),
           CASE WHEN worth.total IS NULL THEN 'no_items' WHEN worth.total <= 0 THEN 'no_value' END
    FROM (SELECT order_id AS id, sum(coalesce(payment_value, 0)) AS total
          FROM order_payments GROUP BY 1) AS paid
    LEFT JOIN order_copies USING (id) LEFT JOIN worth USING (id)
    UNION ALL
    SELECT 'deals', id, total, copies, NULL
    FROM (SELECT mql_id AS id, count(*) AS total FROM closed_deals GROUP BY 1)
    LEFT JOIN (SELECT mql_id AS id, count(*) AS copies FROM marketing_leads GROUP BY 1) USING (id)
)
SELECT measure,
       CASE WHEN id IS NULL THEN 'null_id' WHEN copies IS NULL THEN 'no_parent'
            WHEN copies > 1 THEN 'multiplied' ELSE coalesce(lost, 'carried') END AS reason,
       count(*) AS ids_count, sum(total)::DOUBLE AS source_total,
       coalesce(sum(total * copies) FILTER (lost IS NULL), 0)::DOUBLE AS warehouse_total
FROM per_id
GROUP BY ALL
