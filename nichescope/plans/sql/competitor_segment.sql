-- uses: eligible_competitors
SELECT strategy_segment, video_type,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count,
    (1000 * sum(like_count) // count(like_count) * 0.001)::DECIMAL(20, 2) AS avg_like_count,
    (1000 * sum(comment_count) // count(comment_count) * 0.001)::DECIMAL(20, 2) AS avg_comment_count,
    (1000 * sum(duration_seconds) // count(duration_seconds) * 0.001)::DECIMAL(20, 2) AS avg_duration_seconds,
    count(*) AS video_count,
    (1000 * sum(channel_subscriber_count) // count(channel_subscriber_count) * 0.001)::DECIMAL(20, 2)
        AS avg_channel_subscriber_count
FROM eligible_competitors
GROUP BY ALL
