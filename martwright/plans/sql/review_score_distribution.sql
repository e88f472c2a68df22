SELECT floor(review_score_avg * 2) / 2 AS bin_start, count(*) AS items_count
FROM sale
WHERE review_score_avg IS NOT NULL
GROUP BY ALL
