-- uses: eligible_competitors
SELECT strategy_segment, count(*) FILTER (WHERE video_type = 'regular') AS regular_count,
    count(*) FILTER (WHERE video_type = 'shorts') AS shorts_count, count(*) AS total_count
FROM eligible_competitors
GROUP BY ALL
