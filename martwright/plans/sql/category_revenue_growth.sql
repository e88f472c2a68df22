WITH monthly AS (
    SELECT category, date_trunc('month', bought_at) AS start, sum(amount) AS total
    FROM sale WHERE bought_at IS NOT NULL GROUP BY ALL
)
SELECT category, strftime(m.start, '%Y-%m') AS year_month, m.total::DOUBLE AS revenue,
       sum(if(other.start = m.start - INTERVAL 1 MONTH, other.total, 0))::DOUBLE
           AS previous_month_revenue,
       sum(if(other.start = m.start - INTERVAL 1 YEAR, other.total, 0))::DOUBLE
           AS previous_year_revenue,
       sum(if(other.start BETWEEN date_trunc('year', m.start) AND m.start, other.total, 0))::DOUBLE
           AS year_to_date_revenue
FROM monthly m JOIN monthly other USING (category)
GROUP BY category, m.start, m.total
