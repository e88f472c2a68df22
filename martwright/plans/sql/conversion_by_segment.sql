SELECT business_segment, count(*) AS mql_count, sum(is_converted)::BIGINT AS converted_count,
       round(avg(100 * is_converted)::DECIMAL(38, 9), 2)::DOUBLE AS conversion_rate_pct,
       round(avg(declared_monthly_revenue)::DECIMAL(38, 9), 2)::DOUBLE
           AS avg_declared_monthly_revenue
FROM lead
GROUP BY business_segment
HAVING mql_count >= 5
ORDER BY conversion_rate_pct DESC, business_segment
LIMIT 15
