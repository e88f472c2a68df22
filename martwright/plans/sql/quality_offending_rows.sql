SELECT check_name, id AS offending_id, count(*) AS row_count FROM offence GROUP BY ALL
