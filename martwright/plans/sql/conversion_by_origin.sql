SELECT origin, count(*) AS mql_count, sum(is_converted)::BIGINT AS converted_count,
       round(avg(100 * is_converted)::DECIMAL(38, 9), 2)::DOUBLE AS conversion_rate_pct,
       round(avg(conversion_delay_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_conversion_delay_days
FROM lead
GROUP BY ALL
