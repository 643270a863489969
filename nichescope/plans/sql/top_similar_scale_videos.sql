-- uses: eligible_competitors
SELECT period_name, strategy_segment, video_type,
    (row_number() OVER (
        PARTITION BY period_name, strategy_segment, video_type ORDER BY view_count DESC, video_id))::INTEGER AS place,
    video_id, title, channel_id, channel_subscriber_count, view_count
FROM eligible_competitors JOIN publish_periods ON published_at BETWEEN first_day AND last_day
WHERE channel_subscriber_count <= 400 AND view_count IS NOT NULL
QUALIFY place <= 20
