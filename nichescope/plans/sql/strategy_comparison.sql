-- uses: market_at_subject_size self_segment latest_subscribers
SELECT subject_id, strategy_segment AS segment, video_type, avg_view_count, avg_like_count, avg_comment_count,
    avg_duration_seconds, video_count, avg_channel_subscriber_count, normalized_avg_view_count,
    similar_scale_avg_view_count, similar_scale_video_count
FROM market_at_subject_size
UNION ALL
SELECT subject_id, 'self', video_type, avg_view_count, avg_like_count, avg_comment_count,
    avg_duration_seconds, video_count, subscribers::DECIMAL(20, 2), NULL, avg_view_count, video_count
FROM self_segment JOIN latest_subscribers USING (subject_id)
