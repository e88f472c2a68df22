WITH RECURSIVE link AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM customers
    WHERE customer_id IS NOT NULL
),
step AS (
    SELECT DISTINCT a.person, b.person AS next_person FROM link a JOIN link b USING (customer_id)
),
reach(customer_id, person) AS (
    FROM link
    UNION SELECT customer_id, next_person FROM reach JOIN step USING (person)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (
    SELECT customer_id, coalesce(min(smallest), customer_id) AS group_id
    FROM reach
    LEFT JOIN (SELECT person, min(customer_id) AS smallest FROM link GROUP BY person) USING (person)
    GROUP BY customer_id
)
