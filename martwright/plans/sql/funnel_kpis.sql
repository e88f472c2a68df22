SELECT count(*) AS mql_count, sum(is_converted)::BIGINT AS converted_count,
       round(avg(100 * is_converted)::DECIMAL(38, 9), 2)::DOUBLE AS conversion_rate,
       round(avg(conversion_delay_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_conversion_delay
FROM lead
WHERE origin = 'search_ads'
