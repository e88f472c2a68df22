SELECT *, coalesce(try_cast(value AS DOUBLE), 0) AS value_num,
       count(*) OVER (PARTITION BY area) AS checks_count
FROM finding
