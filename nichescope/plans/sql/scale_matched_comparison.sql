-- uses: market_at_subject_size
SELECT subject_id, market.strategy_segment, market.video_type, 2 * subscribers AS max_subscribers,
    count(video_id) AS cohort_video_count,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS cohort_avg_view_count
FROM market_at_subject_size AS market
LEFT JOIN eligible_competitors AS videos
    ON videos.strategy_segment = market.strategy_segment AND videos.video_type = market.video_type
    AND channel_subscriber_count BETWEEN 0 AND 2 * subscribers
GROUP BY ALL
