SELECT sr_id, sum(is_converted)::BIGINT AS converted_count
FROM lead
GROUP BY sr_id
ORDER BY converted_count DESC, sr_id
LIMIT 15
