WITH purchase AS (
    SELECT customer_unique_id, bought_at,
           min(bought_at) OVER (PARTITION BY customer_unique_id) AS first_at,
           strftime(first_at, '%Y-%m') AS cohort_month
    FROM order_row
    WHERE customer_unique_id IS NOT NULL AND bought_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', first_at, bought_at)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_people, cohort_size,
       100 * active_people / cohort_size AS retention_pct
FROM purchase
JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM purchase GROUP BY 1
) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
