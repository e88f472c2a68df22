SELECT count(*) AS mql_count,
       round(avg(100 * is_converted)::DECIMAL(38, 9), 2)::DOUBLE AS conversion_rate_pct
FROM lead
