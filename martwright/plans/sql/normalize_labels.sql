SELECT column_name, raw AS raw_label, label, coalesce(label, 'unknown') AS label_or_unknown,
       count(*) AS row_count
FROM spelling LEFT JOIN cleaned USING (raw)
GROUP BY ALL
