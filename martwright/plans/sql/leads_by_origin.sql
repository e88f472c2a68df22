SELECT origin, count(*) AS mql_count FROM lead GROUP BY ALL
