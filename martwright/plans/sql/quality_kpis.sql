SELECT count(*) AS total_checks, count(DISTINCT area) AS areas_count,
       (SELECT count(*) FROM offence WHERE area = 'relationships') AS relationship_issues,
       count(*) FILTER (area = 'missing') AS missing_checks
FROM finding
