SELECT strftime(first_contact_date, '%Y-%m') AS year_month, count(*) AS mql_count,
       sum(is_converted)::BIGINT AS converted_count,
       round(avg(100 * is_converted)::DECIMAL(38, 9), 2)::DOUBLE AS conversion_rate_pct
FROM lead
WHERE first_contact_date IS NOT NULL
GROUP BY ALL
