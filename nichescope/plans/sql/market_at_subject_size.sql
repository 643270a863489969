-- uses: market_summary latest_subscribers
SELECT subject_id, subscribers, market_summary.*,
    CASE WHEN video_type = 'regular' THEN (
        ((avg_view_count * 100000)::HUGEINT * subscribers
            // nullif((avg_channel_subscriber_count * 100)::HUGEINT, 0)) * 0.001
    )::DECIMAL(20, 2) END AS normalized_avg_view_count
FROM (SELECT *, unnest(['regular', 'shorts']) AS video_type FROM latest_subscribers)
JOIN market_summary USING (video_type)
