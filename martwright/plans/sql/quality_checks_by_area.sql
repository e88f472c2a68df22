SELECT area, count(*) AS checks_count FROM finding GROUP BY area
