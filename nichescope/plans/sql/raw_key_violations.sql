SELECT video_id, strategy_segment, count(*) AS row_count
FROM competitor_raw
GROUP BY ALL
HAVING count(*) > 1 OR video_id IS NULL OR strategy_segment IS NULL
