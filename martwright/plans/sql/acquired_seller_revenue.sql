WITH credited AS (
    SELECT seller_id, first(origin ORDER BY won_date NULLS LAST, origin) AS origin
    FROM lead WHERE seller_id IS NOT NULL GROUP BY seller_id
),
brought AS (
    SELECT origin, count(*) AS won, count(total) AS selling, sum(total) AS total
    FROM credited
    LEFT JOIN (SELECT seller_id, sum(amount) AS total FROM sale GROUP BY ALL) USING (seller_id)
    GROUP BY origin
)
SELECT origin, mql_count, coalesce(won, 0) AS sellers_won, coalesce(selling, 0) AS sellers_selling,
       coalesce(total, 0)::DOUBLE AS revenue, revenue / mql_count AS revenue_per_lead
FROM (SELECT origin, count(*) AS mql_count FROM lead GROUP BY origin)
LEFT JOIN brought USING (origin)
