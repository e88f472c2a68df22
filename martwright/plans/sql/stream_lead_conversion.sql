SELECT strftime(first_contact_date, '%Y-%m') AS year_month, origin, count(*) AS mql_count,
       sum(is_converted)::BIGINT AS converted_count
FROM lead
WHERE first_contact_date IS NOT NULL
GROUP BY ALL
