-- uses: eligible_competitors
SELECT strategy_segment, video_type,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS similar_scale_avg_view_count,
    count(*) AS similar_scale_video_count
FROM eligible_competitors
WHERE channel_subscriber_count <= 400
GROUP BY ALL
